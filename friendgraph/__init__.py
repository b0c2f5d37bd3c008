"""Friendship-graph analytics on Spark.

The library answers questions about a social network's friendship lists and
member profiles: the mutual friends of every pair of friends, the pairs that
share the most, the names and states of the friends two members share, and the
members whose youngest friend is oldest.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so Spark
plans, partitions and recovers the work.

Subpackages
-----------
``functions``  column expressions shared by the operators (ages, parsing, labels)
``sources``    readers and writers for the raw text lines and typed tables
``operators``  graph, profile, label and ranking operators
``plans``      ready-made reports and jobs that read a data folder
``streaming``  incremental versions of the adjacency, profile and count tables
"""

__version__ = "0.1.0"
