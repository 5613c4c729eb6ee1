"""Generic DataFrame operators used by the station queries.

``fold`` (latest / first row per key as aggregates), ``sequence``
(distributed sequence numbers, positions and running sums), ``scope``
(role-scoped figures and listings), ``pairs`` (replicated pair listings,
broadcast one-row scalars), ``ids`` (ids for created entities),
``quality`` (row rules, duplicates, orphans) and ``ordered_changes``
(ordered keyed edits decided as a fixpoint).
"""
