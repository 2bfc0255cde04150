"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding `card_events`,
`card_holders` and `bus_records` (one Parquet dataset each) and returns a
DataFrame; nothing is collected. Jobs that write their result also take
their output location from the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txwatch.operators import blocks, cases, enrich, history, monitor, patterns, reports, rules
from txwatch.session import job_path, scratch_path
from txwatch.sources import messages, registry, sinks, versions
from txwatch.sources.tables import bus_records, card_events, card_holders

# --- transactions: rules --------------------------------------------------


def amount_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.amount_threshold(card_events(spark, tables_dir))


def over_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.over_limit(card_events(spark, tables_dir))


def tag_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.over_limit_alarms(card_events(spark, tables_dir))


def window_breach_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.window_breach_counts(card_events(spark, tables_dir))


def limit_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.limit_breaches(card_events(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.moving_average(card_events(spark, tables_dir))


def moving_average_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.moving_average_spikes(card_events(spark, tables_dir))


def location_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.location_changes(card_events(spark, tables_dir))


def detect_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rules.detect_all(card_events(spark, tables_dir))


def block_running_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    stats = blocks.block_running_stats(card_events(spark, tables_dir))
    return stats.select("seq", "block", "block_row", "running_mean", "running_std")


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.zscore_outliers(card_events(spark, tables_dir))


def zscore_outliers_by_card(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.zscore_outliers(card_events(spark, tables_dir), by="card_id")


def amount_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return blocks.amount_deviation(card_events(spark, tables_dir))


# --- transactions: patterns and history -------------------------------------


def amount_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.amount_band(card_events(spark, tables_dir))


def test_charge_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.small_then_large(card_events(spark, tables_dir), gap=0)


def lookalike_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.small_then_large(card_events(spark, tables_dir), gap=1)


def isolated_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.isolated_spikes(card_events(spark, tables_dir))


def limit_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.limit_changes(card_events(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.late_arrivals(card_events(spark, tables_dir))


# --- transactions: reports --------------------------------------------------


def card_alarm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = card_events(spark, tables_dir)
    return reports.card_alarm_summary(events, rules.detect_all(events))


def daily_alarm_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = card_events(spark, tables_dir)
    return reports.daily_alarm_rates(events, rules.detect_all(events))


def flagged_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.flagged_transactions(rules.detect_all(card_events(spark, tables_dir)))


def card_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_activity_profile(card_events(spark, tables_dir))


def amount_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_band_mix(card_events(spark, tables_dir))


def top_cards_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_cards_by_volume(card_events(spark, tables_dir))


def card_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.card_velocity(card_events(spark, tables_dir))


def approx_active_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_active_cards(card_events(spark, tables_dir))


def amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.amount_quantiles(card_events(spark, tables_dir))


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.iso_timestamp(card_events(spark, tables_dir))


def format_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.format_amount(card_events(spark, tables_dir))


def normalize_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.normalize_precision(card_events(spark, tables_dir))


# --- registry ---------------------------------------------------------------


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.read_registry(spark, f"{tables_dir.rstrip('/')}/card_holders.parquet")


def flatten_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.flatten_registry(card_holders(spark, tables_dir))


def card_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return registry.card_count(card_holders(spark, tables_dir))


def write_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    out = scratch_path(spark, "registry")
    registry.write_registry(cards, out)
    return spark.read.schema(registry.schemas.REGISTRY).parquet(out)


def load_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = registry.read_registry(spark, f"{tables_dir.rstrip('/')}/card_holders.parquet", validate=False)
    root = scratch_path(spark, "registry-load")
    cards, _suspect = registry.load_registry(users, f"{root}/cards", f"{root}/suspect-limits")
    return cards


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    return enrich.enrich_transactions(card_events(spark, tables_dir), cards)


def away_from_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    return enrich.away_from_home(card_events(spark, tables_dir), cards)


def away_from_home_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    return enrich.away_from_home_by_distance(card_events(spark, tables_dir), cards)


def unknown_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    return enrich.unknown_cards(card_events(spark, tables_dir), cards)


def enriched_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    return enrich.detect_and_enrich(card_events(spark, tables_dir), cards)


def user_alarm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = card_events(spark, tables_dir)
    users = card_holders(spark, tables_dir)
    cards = registry.flatten_registry(users)
    return enrich.user_alarm_summary(events, users, cards, rules.detect_all(events))


# --- message topics ---------------------------------------------------------


def read_raw_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.read_raw_messages(bus_records(spark, tables_dir))


def replay_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.replay_topics(bus_records(spark, tables_dir))


def parse_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.parse_transactions(bus_records(spark, tables_dir))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.read_transactions(bus_records(spark, tables_dir))


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.quarantine_malformed(bus_records(spark, tables_dir))


def as_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.as_amount(bus_records(spark, tables_dir))


def route_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.route_topic(bus_records(spark, tables_dir))


def to_message_alarm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.typed_alarms_as_messages(bus_records(spark, tables_dir))


def alarm_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.alarm_label(bus_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.duplicate_deliveries(bus_records(spark, tables_dir))


def alarm_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.alarm_latency(bus_records(spark, tables_dir))


def alarm_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return messages.alarm_topic_reconciliation(bus_records(spark, tables_dir))


# --- monitoring ---------------------------------------------------------------


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.activity_feed(bus_records(spark, tables_dir))


def activity_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed(spark, tables_dir)


def activity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.activity_counts(_feed(spark, tables_dir))


def alarms_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.alarms_by_type(_feed(spark, tables_dir))


def fraud_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.fraud_percentage(_feed(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.amount_histogram(_feed(spark, tables_dir))


def limit_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.limit_histogram(_feed(spark, tables_dir))


def amount_histogram_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.amount_histogram(_feed(spark, tables_dir), last_n=None)


def limit_histogram_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.limit_histogram(_feed(spark, tables_dir), last_n=None)


def latest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.latest_messages(_feed(spark, tables_dir))


def recent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitor.recent_activity(_feed(spark, tables_dir))


# --- alarm sinks and batch jobs ----------------------------------------------


def write_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed alarms of the main rules as JSON messages, also published to an alarm folder."""
    root = job_path(spark, "alarms")
    out = versions.replace_table(sinks.alarm_messages(rules.detect_all(card_events(spark, tables_dir))), f"{root}/table")
    sinks.publish_once(out, f"{root}/messages")
    return out


def write_message_alarms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threshold alarms in the message shape, also published to an alarm folder."""
    root = job_path(spark, "message-alarms")
    alarms = rules.amount_threshold(card_events(spark, tables_dir))
    out = versions.replace_table(sinks.message_alarm_messages(alarms), f"{root}/table")
    sinks.publish_once(out, f"{root}/messages")
    return out


def backfill_detect_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch backfill: the main rules over the landed history, written as one
    alarm table (a rerun replaces it) and read back."""
    return versions.replace_table(rules.detect_all(card_events(spark, tables_dir)), job_path(spark, "backfill-alarms"))


# --- case work -----------------------------------------------------------------


def alarm_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alarms of the main rules gathered into one case per card and busy spell."""
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    found = cases.alarm_cases(rules.detect_all(card_events(spark, tables_dir)), cards)
    return versions.replace_table(found, job_path(spark, "alarm-cases"))


def recover_missed_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Limit breaches that live detection missed, published as alarm messages once."""
    root = job_path(spark, "missed-breaches")
    missed = versions.replace_table(cases.missed_breaches(card_events(spark, tables_dir)), f"{root}/table")
    sinks.publish_once(sinks.alarm_messages(missed), f"{root}/messages")
    return missed


def audit_alarm_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected alarms of all five rules against the published ones, with a table of
    alarms per label and status beside it."""
    root = job_path(spark, "alarm-audit")
    audit = versions.replace_table(cases.audit_alarms(bus_records(spark, tables_dir)), f"{root}/alarms")
    counts = audit.groupBy("label", "status").agg(F.count(F.lit(1)).alias("alarms"))
    versions.replace_table(counts, f"{root}/counts")
    return audit


# --- history ---------------------------------------------------------------------


def clean_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean transaction table by date, with the unusable transactions in a table beside it."""
    root = job_path(spark, "clean-history")
    events = card_events(spark, tables_dir)
    cards = registry.flatten_registry(card_holders(spark, tables_dir))
    versions.replace_table(history.quarantined(events), f"{root}/quarantine")
    return versions.replace_table(history.clean_history(events, cards), f"{root}/transactions", "event_date")


def repair_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The card registry with lost cards, limits and homes restored from the history. It is
    a new version of its own, so a failed run leaves the old registry as it was."""
    users = card_holders(spark, tables_dir)
    repaired = history.repair_registry(clean_history(spark, tables_dir), users)
    return versions.replace_table(repaired, job_path(spark, "repaired-registry"))


def simulate_card_blocking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges that blocking each card for an hour after an alarm would have refused."""
    events = card_events(spark, tables_dir)
    return history.simulate_card_blocking(events, rules.detect_all(events))
