"""Standard parameters of the bundled jobs.

Reports never read the wall clock: a batch run pins its reporting instant so a
rerun over the same snapshot gives the same answer.
"""

# Reporting instant for the seven-day, one-day and 24-hour reports.
REPORT_AS_OF = "2026-05-01T00:00:00+00:00"
# A busy hour used by the momentum report.
MOMENTUM_AS_OF = "2026-04-30T15:00:00+00:00"
# Lower bound of the event-count and partition-scan reports.
EVENT_COUNT_SINCE = "2026-04-30T00:00:00+00:00"
EVENTS_SINCE = "2026-04-24T00:00:00+00:00"
# Instant the relay stamps on events that carry no time of their own, and on acknowledgements.
RELAY_RUN_TIME = "2026-05-01T00:00:00+00:00"
# Carts that start from here on are scored by what was learned before.
CART_SPLIT_TIME = "2026-04-15T00:00:00+00:00"
# Sales up to here are learned from; the two weeks that follow are forecast.
FORECAST_SPLIT_TIME = "2026-04-17T00:00:00+00:00"
FORECAST_DAYS = ("2026-04-17", "2026-04-30")
# Prefixes of smoke-test identities (case-sensitive).
TEST_PREFIXES = ("test-", "TEST-")
# Seed of every seeded draw (image backfills, generated prices, sampling).
SEED = 42
