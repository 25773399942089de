"""Graph algorithms on the network of stations connected by trips.

Each job scans the trips once and aggregates them to one row per route or station-day. Most then run
iterative joins on that table. State is materialized to the shared scratch directory every few
iterations, which truncates lineage and limits recomputation after executor loss to those iterations.
"""
