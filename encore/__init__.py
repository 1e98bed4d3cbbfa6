"""encore: a Spark-native warehouse for music-streaming activity.

It loads an activity log and a song catalog (typed tables or raw JSON) into
staging tables, reports what it cannot load, builds a star schema of plays,
users, songs, artists and time, and answers listening analytics over it.
Everything is expressed with the DataFrame API so Catalyst plans it and the
same code runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
