"""Bulk, rule-checked changes driven by the request log.

Each job reads the requests of one kind, checks them against the tables as
given, and decides them as if they were applied one at a time in arrival
order.  Where a decision depends on earlier requests it is expressed as an
aggregate per key (the first accepted request per key wins for inserts, the
last one for statuses, the last non-null value per column for patches), so
partial aggregation absorbs hot keys before any shuffle.
"""
