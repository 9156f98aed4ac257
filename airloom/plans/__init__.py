"""Jobs and reports, organized by domain.

Each package contains DataFrame transformations and a `queries` module that runs them on a directory of tables.
"""
