"""flightnet: airline route networks as Spark jobs.

Load raw country, airline, airport and route feeds into validated tables,
query them as node and relationship DataFrames or SQL views, search the
trip graph, and validate route lines as a stream. Importing the package
starts no Spark session; every entry point takes one.
"""

__version__ = "0.1.0"
