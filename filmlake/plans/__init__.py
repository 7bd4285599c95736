"""Jobs, organized by subject area.

Each package's modules contain DataFrame transformations and warehouse loads.
``queries`` runs them on an input directory, and the ``.sql`` files provide independent
reference implementations for the tests.
"""
