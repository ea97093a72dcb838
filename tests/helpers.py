import json
import math
import pathlib
import time

from graphyard.graph import Graph


def graph(spark, vertices, edges, vschema, eschema):
    return Graph(spark.createDataFrame(vertices, vschema), spark.createDataFrame(edges, eschema))


def weighted(spark, edges, ids=None):
    """A graph of LONG ids with (src, dst, weight) edges; vertices are ``ids`` or all endpoints."""
    if ids is None:
        ids = sorted({x for e in edges for x in e[:2]})
    return graph(spark, [(i,) for i in ids], edges, "id long", "src long, dst long, weight long")


def many_links(spark, n=20_000):
    """A graph of ``n`` vertices with long names as ids and four edges from each, one of them to the same hub."""
    def name(i):
        return f"concat('a vertex with the number ', ({i}) % {n})"
    vertices = spark.range(n).selectExpr(f"{name('id')} AS id")
    edges = spark.range(4 * n).selectExpr(f"{name('id')} AS src", f"{name(f'IF(id < {n}, 7, pmod(hash(id), {n}))')} AS dst")
    return Graph(vertices, edges)


def as_map(df, key="id", value=None):
    rows = df.collect()
    if value is None:
        return {r[key]: r for r in rows}
    return {r[key]: r[value] for r in rows}


def close(a, b, rel=1e-9, abs_tol=1e-9):
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def _measured(spark, job, amount):
    """What ``amount`` of their metrics adds up to over the tasks of ``job()``, from the session's event log."""
    folder = pathlib.Path(spark.conf.get("spark.eventLog.dir").removeprefix("file://"))
    log = next(folder.glob(f"{spark.sparkContext.applicationId}*"))

    def total():
        tasks = [json.loads(line).get("Task Metrics") for line in log.read_text().splitlines() if "SparkListenerTaskEnd" in line]
        return sum(amount(m) for m in tasks if m)

    before = total()
    job()
    time.sleep(1)  # the log is written a moment later
    return total() - before


def bytes_moved(spark, job):
    """How many bytes the tasks of ``job()`` shuffled, spilled and wrote."""
    return _measured(spark, job, lambda m: m["Shuffle Write Metrics"]["Shuffle Bytes Written"] + m["Disk Bytes Spilled"] + m["Output Metrics"]["Bytes Written"])


def rows_read(spark, job):
    """How many rows the tasks of ``job()`` read from tables."""
    return _measured(spark, job, lambda m: m["Input Metrics"]["Records Read"])
