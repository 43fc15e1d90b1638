"""Downloads that fail, stop and go on, with a fetcher that answers from a table of made-up pages."""

from __future__ import annotations

import os
import time

import pytest

from civicstat.sources.downloads import fetch_outcomes, fetch_pending, read_ledger

URLS = "resource_id string, url string"


def _log(folder: str, url: str, start: float) -> None:
    with open(os.path.join(folder, "log"), "a") as log:
        log.write(f"{url} {start} {time.time()}\n")


def _logged(folder: str) -> list[tuple[str, float, float]]:
    with open(os.path.join(folder, "log")) as log:
        return [(u, float(a), float(b)) for u, a, b in map(str.split, log)]


def test_a_run_goes_on_where_it_stopped(spark, scratch_dir):
    rows = [(f"r{k}", f"http://host{k % 3}/{k}") for k in range(12)] + [("r1", "http://host1/1"), ("none", None)]
    resources, ledger = spark.createDataFrame(rows, URLS), os.path.join(scratch_dir, "ledger")
    flag = os.path.join(scratch_dir, "broken")
    open(flag, "w").close()

    def fetcher(url):
        start = time.time()
        time.sleep(0.02)
        if url.endswith("/7") and os.path.exists(flag):
            os._exit(1)  # the worker is lost with its queue half done
        _log(scratch_dir, url, start)
        if url.endswith("/4"):
            raise OSError("no route")
        return (404, None, b"gone") if url.endswith("/5") else (200, None, url.encode())

    with pytest.raises(Exception):
        fetch_pending(resources, fetcher, ledger)
    done = read_ledger(spark, ledger).count()
    os.rename(flag, flag + "-mended")
    assert fetch_pending(resources, fetcher, ledger) >= 12 - done
    again = {r.resource_id: r.requests for r in fetch_outcomes(resources, ledger).collect() if not r.fetched}
    assert set(again) == {"r4", "r5", "none"} and fetch_pending(resources, fetcher, ledger) == 2
    outcomes = {r.resource_id: r for r in fetch_outcomes(resources, ledger).collect()}
    assert (outcomes["r5"].http_status, outcomes["r5"].bytes, outcomes["r4"].http_status) == (404, 0, None)
    assert outcomes["r10"].bytes == len("http://host1/10") and outcomes["none"].requests == 0
    log = _logged(scratch_dir)
    for k in set(range(12)) - {4, 5}:
        assert sum(u == f"http://host{k % 3}/{k}" for u, *_ in log) == 1  # no finished download was repeated
    for host in range(3):  # and no host had two requests at a time
        mine = sorted((a, b) for u, a, b in log if u.startswith(f"http://host{host}/"))
        assert all(x[1] <= y[0] for x, y in zip(mine, mine[1:]))
