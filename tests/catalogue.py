"""A synthetic three-film catalogue shared by several tests."""

SMALL_CATALOGUE = {
    "films": [
        ("ff00000001", 1, "Маяк", "Kestrel Point", 2021, "Norway", 101),
        ("ff00000002", 2, "Café Noir", "Café Noir", 2022, "UK", 95),
        ("ff00000003", 3, "Соль", "Salt", 2022, "Chile", 88),
    ],
    "details": [
        dict(film_id=f"ff0000000{number}", imdb_reference=f"tt{number}")
        for number in (1, 2, 3)
    ],
    "genres": [(1, "Drama"), (2, "Comedy")],
    "films_genre": [
        ("ff00000001", 1),
        ("ff00000001", 2),
        ("ff00000001", 1),
        ("ff00000002", 1),
    ],
    "persons": [
        (f"pp0000000{number}", number, name, name, None, None, f"nm{number}")
        for number, name in enumerate(
            ["Zoe Lind", "Ada Roy", "Max Orr", "Ivy Unn"], start=1
        )
    ],
    "filmography": [
        (1, "ff00000001", "pp00000001", "режиссер"),
        (2, "ff00000001", "pp00000002", "РЕЖИССЁР"),
        (3, "ff00000001", "pp00000003", "артист"),
        (4, "ff00000002", "pp00000003", "артист"),
    ],
}
