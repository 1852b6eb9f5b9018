"""Normalising archived fare-source responses (the ``payloads`` table) into offers.

Each source's JSON is parsed with a declared schema by ``from_json`` and
flattened with ``posexplode`` and map lookups, all inside Spark tasks; a body is
parsed where it lies and only small flat rows are shuffled afterwards.
"""
