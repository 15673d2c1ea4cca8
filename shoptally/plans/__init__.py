"""Jobs over a product-event store: each takes a session and the store's folder.

Every job reads the landed tables of the folder it is given and returns a
DataFrame; jobs that maintain tables also write them under the session's
checkpoint folder. Where a job's result can be stated in plain SQL, the SQL
sits beside it as a constant, written for DuckDB over views named like the
tables, and the tests compare the two.
"""
