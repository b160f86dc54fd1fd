"""Analytics on the stored cubes: point time series, triggers, maps, climatologies, events and models.

Window functions and collected lists cover a single cell's time series, so their size is bounded by the number of
days regardless of scene size.
"""
