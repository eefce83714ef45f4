"""reelrank: a Spark-native movie recommendation analytics library.

Every public function maps DataFrames to DataFrames (or runs a Structured
Streaming query) so that whole tables of users, items and events are served
in one distributed job rather than one user per call.

Sub-packages
------------
sources    declared-schema readers, cleaning, file formats and the embedding store
functions  column expressions shared by the operators (hashing, text, vectors, top-k)
operators  table operators: profiles, features, search, ranking, vectors, analytics
streaming  Structured Streaming jobs over the feed event log and embedding pushes
plans      end-to-end jobs that read the raw tables from a folder and return results
"""

__version__ = "0.1.0"
