"""Count windows against a brute-force computation on generated rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.conftest import at
from tests.helpers import rows
from windrift import schemas
from windrift.operators.count_windows import count_window_sum

row = st.tuples(st.integers(0, 40), st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5)))


def brute_force(data, n):
    by_key = {}
    for seq, t, key, value in sorted(set(data), key=lambda r: (r[1], r[0])):
        if value is not None:
            by_key.setdefault(key, []).append((seq, value))
    out = []
    for key, items in by_key.items():
        for k in range(len(items) // n):
            run = items[k * n:(k + 1) * n]
            out.append((key, k + 1, run[0][0], run[-1][0], sum(v for _, v in run)))
    return sorted(out, key=lambda r: tuple((0, 0) if v is None else (1, v) for v in r))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=60), st.integers(1, 4), st.sampled_from([2, 5, 1000]))
def test_keyed_count_windows_match_brute_force(spark, items, n, budget):
    data = [(i, at(t), key, value) for i, (t, key, value) in enumerate(items)]
    data += data[: len(data) // 5]  # redelivered copies
    df = spark.createDataFrame(data, schemas.TICKS)
    got = count_window_sum(df.where("value is not null"), n=n, keys=["id"], rows_per_task=budget)
    assert rows(got, "id", "window_index", "first_seq", "last_seq", "total") == brute_force(data, n)
