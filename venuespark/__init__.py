"""venuespark: Spark jobs for a venue (café) finder.

The package turns a raw business-licence registry into a clean, geocoded
venue catalogue, answers location and name searches over it, links venues to
search listings and extracts menu prices from stored pages, and trains,
evaluates and refreshes an ALS recommender from stored and streamed likes.

Every operator takes and returns Spark DataFrames (or fitted models); the
work runs as Spark SQL plans, Spark ML fits and Structured Streaming queries.
"""

__version__ = "0.1.0"
