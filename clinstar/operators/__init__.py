"""DataFrame -> DataFrame building blocks.

Operators create no session, read no clock and collect no table to the
driver; parameters such as an ``as_of`` date are explicit arguments.
"""
