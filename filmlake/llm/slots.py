"""Match a host's equivalence classes against a page to determine their nesting and slot contents.

A class is a list of tokens in document order. A *slot* is the gap following one of those tokens
within an occurrence of the class, and is identified by that token.
"""

from collections import Counter
from collections.abc import Collection, Sequence

from filmlake.llm.markup import CLOSE, CONTAINER, HEADING, NUM_TOKEN_KINDS, TEXT, Token

# The top-level slot, outside all classes.
ROOT_SLOT = 0

# Text inside repeated records is down-weighted by this factor when locating the article.
_RECORD_WEIGHT = 0.25


def assign_slots(
    keys: Sequence[int], classes: Sequence[dict]
) -> tuple[list[int | None], dict[int, int | None]]:
    """Return each token's slot (None for class tokens) and each class's parent slot, keyed by its first token.

    A class maps to None if it is invalid on this page: its tokens are out of order, it spans a token
    of an enclosing class, or it occurs in more than one slot.
    """
    class_positions = {
        key: (eq_class["tokens"], index)
        for eq_class in classes
        for index, key in enumerate(eq_class["tokens"])
    }
    slots: list[int | None] = []
    parents: dict[int, int | None] = {}
    # Stack of open class occurrences, outermost first, each mapped to its most recent token.
    open_classes: dict[int, int] = {ROOT_SLOT: ROOT_SLOT}
    for key in keys:
        slot = next(reversed(open_classes.values()))
        slots.append(None if key in class_positions else slot)
        if key not in class_positions:
            continue
        tokens, index = class_positions[key]
        class_id = tokens[0]
        while class_id in open_classes and next(reversed(open_classes)) != class_id:
            parents[open_classes.popitem()[0]] = None
        if open_classes.get(class_id) != (tokens[index - 1] if index else None):
            parents[class_id] = None
        elif index == 0:
            parents[class_id] = slot if parents.get(class_id, slot) == slot else None
        open_classes[class_id] = key
        if key == tokens[-1]:
            del open_classes[class_id]
    return slots, parents


def evidence(
    keys: list[int], weights: list[int], classes: list[dict]
) -> tuple[list[tuple]]:
    """Return a page's template statistics: (token, parent slot of the class it starts, contained weight, total weight)."""
    slots, parents = assign_slots(keys, classes)
    record_slots = _find_nested_slots(
        [eq_class for eq_class in classes if _is_record(eq_class)], classes, parents
    )
    multipliers = (
        0 if slot is None else _RECORD_WEIGHT if slot in record_slots else 1
        for slot in slots
    )
    content_weights = [
        round(weight * multiplier) for weight, multiplier in zip(weights, multipliers)
    ]
    non_repeating_keys = {
        key
        for eq_class in classes
        if not eq_class["repeats"]
        for key in eq_class["tokens"]
    }
    container_weights = {
        key: weight
        for key, weight in _sum_container_weights(keys, content_weights).items()
        if key in non_repeating_keys
    }
    total_weight = sum(content_weights)
    return (
        [
            (key, parents.get(key), container_weights.get(key, 0), total_weight)
            for key in parents.keys() | container_weights.keys()
        ],
    )


def extract_article_blocks(
    tokens: Sequence[Token],
    template: Sequence[dict],
    host_container_keys: Collection[int],
) -> tuple[list[str], bool]:
    """Return the text blocks in the article's slots, and whether the template was used to locate them.

    The article root is the innermost container holding most of the text, taken from
    ``host_container_keys`` if any are present and otherwise inferred from this page. The headline and
    any blocks directly inside an enclosing ``article`` element are included. Records that contain
    boilerplate text, such as comments with a "Reply" label, are excluded.
    """
    keys = [token.key for token in tokens]
    parents = {eq_class["tokens"][0]: eq_class["slot"] for eq_class in template}
    boilerplate_records = [
        eq_class
        for eq_class in template
        if _is_record(eq_class) and _count_tokens_of_kind(eq_class, TEXT)
    ]
    excluded_slots = _find_nested_slots(boilerplate_records, template, parents) | {None}
    content_mask = [
        bool(token.text) and slot not in excluded_slots
        for token, slot in zip(tokens, assign_slots(keys, template)[0])
    ]
    used_template = not set(host_container_keys).isdisjoint(keys)
    candidate_keys = (
        set(host_container_keys)
        if used_template
        else _find_content_containers(tokens, content_mask)
    )
    root_key = next((key for key in reversed(keys) if key in candidate_keys), ROOT_SLOT)

    blocks: dict[int, str] = {}
    headline: dict[int, str] = {}
    container_stack = [Token(ROOT_SLOT, "")]
    in_root = root_key == ROOT_SLOT
    seen_root = False
    for index, token in enumerate(tokens):
        if token.key % NUM_TOKEN_KINDS == CONTAINER:
            container_stack.append(token)
            in_root |= token.key == root_key
            seen_root |= in_root
        elif token.key - CLOSE == container_stack[-1].key - CONTAINER:
            in_root &= container_stack.pop().key != root_key
        elif content_mask[index]:
            if in_root or (
                container_stack[-1].tag == "article"
                and container_stack[-1].key in candidate_keys
            ):
                blocks[index] = token.text
            if token.tag == "h1" and token.weight and (in_root or not seen_root):
                headline = {index: token.text}
    return [text for _, text in sorted((blocks | headline).items())], used_template


def _find_content_containers(
    tokens: Sequence[Token], content_mask: Sequence[bool]
) -> set[int]:
    """Find containers that hold most of the page's text, occur once, and have multiple blocks or are an ``article``."""
    keys = [token.key for token in tokens]
    weights = [
        token.weight * is_content for token, is_content in zip(tokens, content_mask)
    ]
    container_weights = _sum_container_weights(keys, weights)
    block_counts = _sum_container_weights(keys, content_mask)
    occurrences = Counter(keys)
    total_weight = sum(weights)
    return {
        key
        for key, tag, _, _ in tokens
        if 2 * container_weights[key] > total_weight
        and occurrences[key] == 1
        and (block_counts[key] > 1 or tag == "article")
    }


def _sum_container_weights(keys: Sequence[int], weights: Sequence[int]) -> Counter[int]:
    """Sum the token weights inside each container."""
    container_weights: Counter[int] = Counter()
    open_elements, running_total = [], 0
    for key, weight in zip(keys, weights):
        running_total += weight
        if key % NUM_TOKEN_KINDS > CLOSE:
            open_elements.append((key, running_total))
        elif key % NUM_TOKEN_KINDS == CLOSE:
            element_key, total_at_open = open_elements.pop()
            if element_key % NUM_TOKEN_KINDS == CONTAINER:
                container_weights[element_key] += running_total - total_at_open
    return container_weights


def _find_nested_slots(
    outer_classes: Sequence[dict],
    classes: Sequence[dict],
    parents: dict[int, int | None],
) -> set[int]:
    """Return the slots of ``outer_classes`` and of all classes nested within them."""
    slots: set[int] = set()
    while (
        new_slots := {key for eq_class in outer_classes for key in eq_class["tokens"]}
        - slots
    ):
        slots |= new_slots
        outer_classes = [
            eq_class
            for eq_class in classes
            if parents.get(eq_class["tokens"][0]) in new_slots
        ]
    return slots


def _is_record(eq_class: dict) -> bool:
    """Return whether a class is a repeating multi-element container rather than a section with a heading."""
    is_multi_element_container = (
        eq_class["tokens"][0] % NUM_TOKEN_KINDS == CONTAINER
        and _count_tokens_of_kind(eq_class, CLOSE) > 1
    )
    return (
        eq_class["repeats"]
        and is_multi_element_container
        and not _count_tokens_of_kind(eq_class, HEADING)
    )


def _count_tokens_of_kind(eq_class: dict, kind: int) -> int:
    return sum(key % NUM_TOKEN_KINDS == kind for key in eq_class["tokens"])
