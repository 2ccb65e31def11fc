"""touchline: football match-results analytics on Spark.

Raw JSON match snapshots and API responses become a deduplicated,
partitioned curated table; reports (standings, scoring, home advantage,
weekly trends), rolling team-form features and home/draw/away models are
computed from it with DataFrames, Spark SQL and MLlib, for any number of
leagues and seasons at once.
"""
