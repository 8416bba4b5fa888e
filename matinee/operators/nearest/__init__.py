"""Batch nearest-neighbor search by maximum inner product.

Every search returns neighbor lists: one row per query ``id`` with at least one match, holding an array of
``neighbors`` ids ordered from best to worst and a parallel array of ``scores``. ``tiles.flatten`` explodes them into
ranked rows.
"""
