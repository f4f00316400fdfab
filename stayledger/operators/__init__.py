"""Front-desk business rules implemented as DataFrame transformations.

Operators accept tables with the schemas declared in :mod:`stayledger.sources.schemas`. Input feeds
may contain duplicate rows.
"""
