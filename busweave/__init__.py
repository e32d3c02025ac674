"""busweave: public-transport analytics on Spark DataFrames.

The library matches bus GPS pings to route shapes and stops, flattens
trip-planner itineraries, infers which buses fare-card riders took, and
reports how long bus-to-bus transfers take.  Every operator is a
DataFrame-in, DataFrame-out function built from Spark's own joins,
windows, aggregates and higher-order array expressions.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
