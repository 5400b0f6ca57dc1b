"""cellmeter: Spark jobs for mobile-network measurement campaigns.

Raw tool output (DNS lookups, traceroutes, pings, HTTP/TLS fetches, packet
exports) and modem telemetry are turned into typed, de-duplicated tables, and
every timed measurement is labelled with the modem state it ran under using
as-of and interval lookups that scale with the data.
"""

__version__ = "0.1.0"
