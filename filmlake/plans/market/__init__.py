"""Market analysis: box office revenue combined with the catalog, external scores and awards.

Revenue is always aggregated by run, day or film before it is joined or ranked, so a film with a
large share of all reports causes no data skew after the first shuffle.
"""
