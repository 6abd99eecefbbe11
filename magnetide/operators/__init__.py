"""Generic ``DataFrame -> DataFrame`` operators, independent of the space weather domain.

Time-series operators take ``keys``, the columns that identify a series (empty for a single series),
and ``ts``, the timestamp column. Neither may contain nulls.
"""
