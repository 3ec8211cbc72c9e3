"""The change log of the streams: equal to the latest rows, however many batches."""

import random

from tessera.streaming.changes import append_changes, pieces, read_changes


def test_reading_stays_cheap_and_right_over_many_batches(spark, tmp_path):
    rng, want, root, fanout = random.Random(1), {}, str(tmp_path / "log"), 3
    for batch in range(29):
        rows = {f"u{rng.randint(0, 12)}": (batch * 10 + i, None if i else "x") for i in range(rng.randint(0, 5))}
        table = spark.createDataFrame([(k, *v) for k, v in rows.items()], "user string, n long, t string").coalesce(1)
        old = read_changes(spark, root, ["user"]) if batch == 27 else None
        before = dict(want)
        want |= {k: (*v, batch) for k, v in rows.items()}
        for _ in range(2 if batch in (8, 26) else 1):  # a batch that runs again
            append_changes(table, root, ["user"], batch, fanout)
        if old is not None:  # a reader that began before goes on reading the same state
            assert {r.user: (r.n, r.t, r.batch_id) for r in old.collect()} == before
        if batch in (0, 2, 8, 10, 26, 28):
            assert {r.user: (r.n, r.t, r.batch_id) for r in read_changes(spark, root, ["user"]).collect()} == want
            assert len(pieces(spark, root)) == sum(int(d) for d in _digits(batch + 1, fanout))


def _digits(n: int, base: int) -> list[int]:
    return [] if n == 0 else [*_digits(n // base, base), n % base]
