"""A batch load stopped part way and restarted stores every batch exactly once."""

import datetime
import tempfile
from collections import Counter

from cohortlens.sources.merge import batch_append

SCHEMA = "gene string, patient_id string, expression double, batch_id bigint, loaded_at timestamp"


def made_up_rows():
    t = datetime.datetime(2024, 1, 1)
    rows = []
    for b in range(7):
        for i in range(5):
            rows.append((f"g{i}", f"s{b}", float(i + b), b, t + datetime.timedelta(hours=10 - b, minutes=i)))
    rows.append(rows[0])  # a repeated row stays repeated
    rows.append(("g9", "s9", None, None, None))  # a row with no batch and no load time
    return rows


def stored(df):
    return Counter(tuple(r) for r in df.collect())


def test_stop_restart_and_rerun_store_each_batch_once(spark):
    rows = made_up_rows()
    source = spark.createDataFrame(rows, SCHEMA)
    store = tempfile.mkdtemp(prefix="cohortlens-batches-")
    first = batch_append(source, store, stop_after=3, batches_per_job=2)
    batches = {r[3] for r in first.collect()}
    # latest-loaded batches come first: 6, 5, 4
    assert batches == {6, 5, 4}
    again = batch_append(source, store, stop_after=2, batches_per_job=1)
    assert {r[3] for r in again.collect()} == {6, 5, 4, 3, 2}
    full = batch_append(source, store, batches_per_job=3)
    assert stored(full) == Counter(rows)
    assert stored(batch_append(source, store)) == Counter(rows)
