"""Column expressions for the station rules.

``dates`` (strict ISO days, period anchors), ``times`` (due-time parsing,
wall-clock literals and durations), ``numbers`` (exact money, lenient
quantity intake, percents), ``labels`` (code-to-label maps) and ``formats``
(display texts). All are built-in Spark functions, evaluated JVM-side.
"""
