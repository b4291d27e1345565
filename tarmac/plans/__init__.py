"""End-to-end jobs.  Each takes a session and the folder holding the input
tables (raw_flights, airports, carriers, state_names, state_shapes as Parquet)
and returns its result as a DataFrame; jobs that publish files also write them.
"""
