"""Test the sorts, shuffles and broadcasts of table writes in a session without the library's Spark config."""

import datetime
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from filmlake import schema
from filmlake.plans.catalog import keys
from filmlake.plans.catalog.load import get_inserted_film_lines
from filmlake.plans.database import build
from filmlake.plans.revenue import queries as revenue
from filmlake.plans.revenue.quality import reassign_report_weeks
from filmlake.session import MAX_CONCURRENT_WRITERS_KEY, DEFAULT_SPARK_CONF
from filmlake.sources.warehouse import Warehouse
from filmlake.streaming import queries as streaming
from tests.catalogue import SMALL_CATALOGUE
from tests.support import create_df, write_input_tables, rows
from tests.test_plans import get_final_plan

TUNED_CONF_KEYS = (
    "spark.sql.maxConcurrentOutputFileWriters",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold",
)
BASE_REPORT = dict(
    film_id="ff00000001", country="UK", week=9, gross_profit=5, gross_up_to_date=7
)
RECEIVED_AT = datetime.datetime(2026, 1, 1)
# Once a task has opened writers for this many partitions, it falls back to sorting its remaining rows.
SORT_FALLBACK_THRESHOLD = int(DEFAULT_SPARK_CONF[MAX_CONCURRENT_WRITERS_KEY])


@pytest.fixture(scope="module")
def folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    year_by_id = {1: 2023, 2: 2024, 3: 2024}
    reports = [
        dict(BASE_REPORT, id=id, year=year, date=datetime.date(year, 1, 10))
        for id, year in year_by_id.items()
    ]
    feed = [
        dict(BASE_REPORT, line_id=1, received_at=RECEIVED_AT, op="insert", year=2025),
        dict(
            BASE_REPORT,
            line_id=2,
            received_at=RECEIVED_AT,
            op="update",
            id=1,
            year=2022,
        ),
    ]
    path = tmp_path_factory.mktemp("reports")
    return write_input_tables(
        path, **SMALL_CATALOGUE, revenue_reports=reports, revenue_feed=feed
    )


@pytest.fixture
def plain(spark: SparkSession) -> SparkSession:
    """Return a session with Spark's default write and join strategies and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for conf_key in TUNED_CONF_KEYS:
        session.conf.unset(conf_key)
    return session


@pytest.fixture
def last_write(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[Callable[[str], str]]:
    """Yield a function that returns the plan of the last write whose path contains a given substring.

    For partitioned writes, the plan of a sample partitioned insert in the same session is appended.
    """
    plans_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        if re.search("/revenue_reports/|/lines-", path):
            plans_by_path[path] = get_final_plan(writer._df.select("*"))
        if "part" in writer._df.columns:
            explain_sql = "EXPLAIN INSERT INTO divided SELECT id, int(id) FROM range(3)"
            plans_by_path[path] += writer._df.sparkSession.sql(explain_sql).first()[0]
        original_parquet(writer, path)

    spark.sql(
        "CREATE TABLE divided (id long, part int) USING parquet PARTITIONED BY (part)"
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield lambda substring: [
        plan for path, plan in plans_by_path.items() if substring in path
    ][-1]
    spark.sql("DROP TABLE divided")


def is_written_unsorted(plan: str) -> bool:
    return "WriteFiles" in plan and not re.search(r"Sort \[part|SortMergeJoin", plan)


def test_backfill_weekdays_writes_without_sort_and_restores_session_conf(
    plain, folder, last_write
):
    assert revenue.backfill_weekdays(plain, folder).count() == 3
    assert is_written_unsorted(last_write(".replace."))
    assert [plain.conf.get(conf_key, None) for conf_key in TUNED_CONF_KEYS] == [
        None,
        None,
    ]


def test_explicit_sorted_write_conf_is_respected(plain, folder, last_write):
    plain.conf.set(TUNED_CONF_KEYS[0], "0")
    revenue.backfill_weekdays(plain, folder)
    assert (
        "Sort [part" in last_write(".replace.")
        and plain.conf.get(TUNED_CONF_KEYS[0], None) == "0"
    )


def swap_first_films(warehouse: Warehouse, *extra_key_pairs: tuple[str, str]) -> None:
    key_pairs = [
        ("ff00000001", "ff00000002"),
        ("ff00000002", "ff00000001"),
        *extra_key_pairs,
    ]
    mapping_df = create_df(warehouse.spark, "old_key string, new_key string", key_pairs)
    keys.redirect_references(warehouse, schema.FILMS, mapping_df, "swap")
    assert (
        rows(warehouse.read(schema.REVENUE_REPORTS), "film_id") == [("ff00000002",)] * 3
    )


def test_key_remap_writes_reports_without_sort(plain, folder, last_write):
    swap_first_films(Warehouse.trial(plain, folder))
    assert is_written_unsorted(last_write(".replace."))


def test_key_remap_with_large_mostly_unused_mapping_does_not_shuffle_reports(
    plain, folder, last_write
):
    plain.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    swap_first_films(
        Warehouse.trial(plain, folder), *((f"old{i}", f"new{i}") for i in range(5000))
    )
    plan = last_write(".replace.")
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_inserted_film_lines_are_shuffled_once(plain, last_write):
    feed_df = create_df(
        plain, "line_id long, name string", [(1, "Salt"), (1, "Salt"), (2, "Reef")]
    )
    assert rows(
        get_inserted_film_lines(
            create_df(plain, "line_id long, film_id string", [(1, "f")]), feed_df
        )
    ) == [(1, "Salt", "f")]
    assert last_write("/lines-").count("Exchange") == 2


def test_corrections_are_compacted_without_sort_before_publish(
    plain, folder, last_write, tmp_path, monkeypatch
):
    write_modes, original_publish = [], build.publish

    def record_modes_and_publish(warehouse: Warehouse, *args: object) -> None:
        write_modes.extend(
            write.mode for write in warehouse.current_writes(schema.REVENUE_REPORTS)
        )
        original_publish(warehouse, *args)

    monkeypatch.setattr(build, "publish", record_modes_and_publish)
    build.run_all_loads(plain, folder, str(tmp_path), 2026, "folded")
    assert write_modes == ["replace"] and is_written_unsorted(last_write(".replace."))
    stored_df = Warehouse(plain, str(tmp_path)).read(schema.REVENUE_REPORTS)
    assert rows(stored_df, "id", "year") == [(1, 2022), (2, 2024), (3, 2024), (4, 2025)]


def test_create_tables_writes_reports_without_sort(plain, folder, last_write, tmp_path):
    warehouse = Warehouse(plain, str(tmp_path))
    build.create_tables(warehouse, folder)
    assert is_written_unsorted(last_write(".create."))
    assert rows(warehouse.read(schema.REVENUE_REPORTS), "id", "year") == [
        (1, 2023),
        (2, 2024),
        (3, 2024),
    ]


def test_refile_report_weeks_writes_without_sort(plain, folder, last_write):
    assert rows(revenue.refile_report_weeks(plain, folder), "id", "week") == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert is_written_unsorted(last_write(".replace."))


def test_stream_ingest_creates_target_table_without_sort(plain, folder, last_write):
    assert rows(streaming.stream_revenue_ingest(plain, folder), "line_id", "id") == [
        (1, 4)
    ]
    assert is_written_unsorted(last_write(".create."))


def test_deduplicate_reports_writes_without_sort(plain, folder, last_write):
    assert rows(revenue.deduplicate_reports(plain, folder)) == [(2, 3, True)]
    assert is_written_unsorted(last_write(".replace."))


@pytest.fixture
def small_tasks(plain: SparkSession) -> SparkSession:
    """Return the `plain` session configured so that shuffling a few hundred reports produces several tasks."""
    plain.conf.set("spark.sql.shuffle.partitions", "16")
    plain.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    plain.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    return plain


def make_multi_year_reports(num_years: int) -> list[dict]:
    """Build reports with years assigned round-robin, so any `num_years` consecutive reports cover every year."""
    date_by_id = {
        id: datetime.date(2025 - id % num_years, 6, 10) for id in range(1, 601)
    }
    return [
        dict(BASE_REPORT, id=id, year=date.year, date=date)
        for id, date in date_by_id.items()
    ]


def read_stored_years(warehouse: Warehouse) -> list[tuple[int, int]]:
    return rows(warehouse.read(schema.REVENUE_REPORTS), "id", "year")


def get_max_partitions_per_task(stored_df: DataFrame) -> int:
    paths = " ".join(stored_df.inputFiles())
    return max(Counter(re.findall(r"/part=\w+/part-(\d+)", paths)).values())


@pytest.mark.parametrize(
    "years", [SORT_FALLBACK_THRESHOLD - 1, SORT_FALLBACK_THRESHOLD, 40]
)
def test_create_tables_shuffles_reports_only_to_avoid_sort_fallback(
    small_tasks, last_write, tmp_path, years
):
    reports = make_multi_year_reports(years)
    warehouse = Warehouse(small_tasks, str(tmp_path / "warehouse"))
    build.create_tables(
        warehouse, write_input_tables(tmp_path, revenue_reports=reports)
    )
    assert (
        get_max_partitions_per_task(warehouse.read(schema.REVENUE_REPORTS))
        < SORT_FALLBACK_THRESHOLD
    )
    assert ("Exchange" in last_write(".create.")) == (years >= SORT_FALLBACK_THRESHOLD)
    assert read_stored_years(warehouse) == [
        (report["id"], report["year"]) for report in reports
    ]


def test_skewed_year_partition_is_written_by_multiple_tasks(small_tasks, tmp_path):
    reports_df = small_tasks.range(0, 4000, 1, 4).selectExpr(
        "id", "if(id % 100 < 20, 1990 + id % 100, 2025) AS year"
    )
    stored_df = Warehouse(small_tasks, str(tmp_path)).create(
        schema.REVENUE_REPORTS, reports_df
    )
    assert sum("/part=2025/" in path for path in stored_df.inputFiles()) == 4
    assert rows(stored_df, "id", "year") == rows(reports_df)


def test_reassigning_reports_to_many_years_avoids_sort_fallback(small_tasks, tmp_path):
    reports = [dict(report, year=2025) for report in make_multi_year_reports(40)]
    warehouse = Warehouse.trial(
        small_tasks, write_input_tables(tmp_path, revenue_reports=reports)
    )
    assert rows(reassign_report_weeks(warehouse), "outcome") == [("changed",)] * len(
        reports
    )
    assert (
        get_max_partitions_per_task(warehouse.read(schema.REVENUE_REPORTS))
        < SORT_FALLBACK_THRESHOLD
    )
    assert read_stored_years(warehouse) == [
        (report["id"], report["date"].year) for report in reports
    ]


def test_clustering_table_with_many_years_shuffles_once(
    small_tasks, last_write, tmp_path
):
    reports = [
        dict(report, film_id=f"ff{report['id'] % 7:08d}")
        for report in make_multi_year_reports(40)
    ]
    warehouse = Warehouse.trial(
        small_tasks, write_input_tables(tmp_path, revenue_reports=reports)
    )
    warehouse.cluster(schema.REVENUE_REPORTS)
    assert re.findall(r"Exchange (\w+)", last_write(".replace.")) == [
        "rangepartitioning"
    ]
    assert read_stored_years(warehouse) == [
        (report["id"], report["year"]) for report in reports
    ]


def test_stream_ingest_into_table_with_many_years_avoids_sort_fallback(
    small_tasks, tmp_path
):
    reports = make_multi_year_reports(40)
    feed = [
        dict(BASE_REPORT, line_id=1, received_at=RECEIVED_AT, op="insert", year=1950)
    ]
    input_dir = write_input_tables(
        tmp_path, **SMALL_CATALOGUE, revenue_reports=reports, revenue_feed=feed
    )
    appended_df = streaming.stream_revenue_ingest(small_tasks, input_dir)
    assert rows(appended_df, "line_id", "id", "year") == [(1, len(reports) + 1, 1950)]
    assert get_max_partitions_per_task(appended_df) < SORT_FALLBACK_THRESHOLD


def iter_broadcast_row_counts(plan: JavaObject) -> Iterator[int]:
    """Yield the row count of each broadcast in an executed adaptive plan."""
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "BroadcastQueryStage":
            yield leaf.broadcast().metrics().apply("numOutputRows").value()
        if leaf.nodeName().endswith("QueryStage"):
            yield from iter_broadcast_row_counts(leaf.plan())
        elif leaf.nodeName() == "AdaptiveSparkPlan":
            yield from iter_broadcast_row_counts(leaf.executedPlan())


def test_stream_ingest_does_not_broadcast_full_films_table_or_batch(
    spark, tmp_path, monkeypatch
):
    broadcast_row_counts = set()
    original_parquet = DataFrameWriter.parquet

    def record_broadcasts_and_write(writer: DataFrameWriter, path: str) -> None:
        output_df = writer._df.select("*")
        output_df.collect()
        broadcast_row_counts.update(
            iter_broadcast_row_counts(output_df._jdf.queryExecution().executedPlan())
        )
        original_parquet(writer, path)

    films = [dict(film_id=f"ff{id:08d}", id=id) for id in range(2, 202)]
    base_line = dict(BASE_REPORT, received_at=RECEIVED_AT, op="insert")
    feed = [dict(base_line, line_id=id, film_id=f"ff{id:08d}") for id in range(1, 101)]
    monkeypatch.setattr(DataFrameWriter, "parquet", record_broadcasts_and_write)
    appended_df = streaming.stream_revenue_ingest(
        spark, write_input_tables(tmp_path, films=films, revenue_feed=feed * 2)
    )
    assert rows(appended_df, "line_id", "id") == [(id + 1, id) for id in range(1, 100)]
    # Only the first feed line's film, which is missing from the catalogue, is broadcast.
    assert broadcast_row_counts == {1}
