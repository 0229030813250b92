"""Physical plan shape: work stays in the JVM, scans are pruned, shuffles follow partial aggregation."""

from __future__ import annotations

import contextlib
import io
import re

from window_metrics.operators.payloads import decode_events, split_for_job, CLIENT_METRICS
from window_metrics.plans import batch
from window_metrics.sources.messages import decode_metric_messages
from window_metrics.sources.tables import EVENT_PAYLOADS, METRIC_PAYLOADS, read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns_and_pushes_the_status_filter(spark, data_dir):
    text = _formatted(batch.client_metrics(spark, f"{data_dir}/sf0.001"))
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "translation_id" not in schema and "source_language" not in schema
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,translation_delivered)]" in text
    moving = _formatted(batch.moving_average(spark, f"{data_dir}/sf0.001"))
    assert re.search(r"ReadSchema: struct<timestamp:string,duration:bigint>", moving)


def test_each_shuffle_follows_a_partial_aggregation(spark, data_dir):
    plan = _plan(batch.client_metrics(spark, f"{data_dir}/sf0.001"))
    # Pane step and window step: each exchange sits on a partial hash aggregate.
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    for i in exchanges:
        assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1]


def test_copies_for_very_wide_windows_are_not_shuffled(spark, data_dir):
    shuffles = re.findall(r"Exchange hashpartitioning.*", _plan(batch.wide_windows(spark, f"{data_dir}/sf0.001")))
    assert shuffles and not any("window_end" in line for line in shuffles)


def test_payload_is_parsed_once(spark, data_dir):
    payloads = read_table(spark, f"{data_dir}/sf0.001", EVENT_PAYLOADS)
    for df in (decode_events(payloads), split_for_job(payloads, CLIENT_METRICS)[0]):
        assert _formatted(df).count("parseJson") == 1


def test_published_metrics_are_parsed_once(spark, data_dir):
    published = decode_metric_messages(read_table(spark, f"{data_dir}/sf0.001", METRIC_PAYLOADS))
    assert _formatted(published).count("parseJson") == 1


def test_stream_aggregation_combines_before_the_shuffle_and_keeps_only_aggregates(spark, data_dir):
    from window_metrics.schema import EVENT_SCHEMA
    from window_metrics.sources.messages import read_message_stream
    from window_metrics.sources.tables import TRANSLATION_EVENTS, stream_path
    from window_metrics.streaming.jobs import client_metrics_from_events

    events = read_message_stream(spark, stream_path(f"{data_dir}/sf0.001", TRANSLATION_EVENTS), schema=EVENT_SCHEMA)
    for size, period in [(600, 60), (30, 60), (90, 60)]:
        plan = _plan(client_metrics_from_events(events, size, period))
        assert "EvalPython" not in plan
        lines = plan.splitlines()
        exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        assert "partial_" in lines[exchange + 1]
        assert "StateStoreSave" in plan and "EventTimeWatermark" in plan
