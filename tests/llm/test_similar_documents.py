"""The shingle join against a comparison of all pairs, on made-up texts."""

import random
import re
import time

import pytest

from ledgerlane.llm import components, shingle_join
from ledgerlane.llm.scratch import stored
from ledgerlane.llm.shingle_join import similar_documents


def brute_force(texts, words, percent):
    sets = {}
    for key, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        width = min(words, len(found))
        sets[key] = {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()
    up = {k: k for k in sets}

    def top(x):
        while up[x] != x:
            x = up[x]
        return x

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                up[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), top(k)) for k in keys}


@pytest.mark.parametrize(("words", "percent", "tile_rows"), [(4, 85, 256), (5, 80, 8)])
def test_groups_equal_all_pairs(spark, monkeypatch, words, percent, tile_rows):
    # Small tiles cut the crowds into many blocks.
    monkeypatch.setattr(shingle_join, "TILE_ROWS", tile_rows)
    random.seed(words)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {1: None, 2: "", 3: " \t ", 4: "One", 5: "one", 6: "one two", 7: "É é"}
    for group in range(30):
        base = random.choices(vocabulary, k=random.choice([6, 20, 60, 200, 700]))
        for _ in range(random.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(random.randint(0, max(1, len(base) // 40))):
                copy[random.randrange(len(copy))] = random.choice(vocabulary)
            texts[len(texts) + 1] = " ".join(copy)
    # One line that many documents share, and a crowd of near copies.
    line = " ".join(vocabulary[:16])
    crowd = random.choices(vocabulary, k=120)
    for _ in range(150):
        texts[len(texts) + 1] = line + "\n" + " ".join(random.choices(vocabulary, k=random.randint(1, 60)))
        copy = list(crowd)
        for _ in range(random.randint(0, 5)):
            copy[random.randrange(len(copy))] = random.choice(vocabulary)
        texts[len(texts) + 1] = " ".join(copy)
    rows = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "id long, text string, component string").repartition(5)
    found = {r.id: (r.n_shingles, r.component) for r in similar_documents(rows, "id", "text", words=words, percent=percent).collect()}
    assert found == brute_force(texts, words, percent)


def test_a_crowd_spread_over_many_partitions_keeps_one_link_a_node(spark, monkeypatch):
    kept = []

    def counted(table, name):
        table = stored(table, name)
        if name == "links":
            kept.append(table.count())
        return table

    monkeypatch.setattr(components, "stored", counted)
    crowd = spark.range(400).selectExpr("id + 10 as b", "explode(sequence(0L, 9L)) as a").repartition(40)
    labels = components.components(crowd, "a", "b").collect()
    assert {r.node for r in labels} == set(range(410)) and {r.component for r in labels} == {0}
    # The last table holds every link in both directions.
    assert kept == [409, 818]


def test_empty_table(spark):
    rows = spark.createDataFrame([], "id long, text string")
    assert similar_documents(rows, "id", "text").collect() == []


def test_storing_a_table_leaves_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffles = lambda: {f.getName() for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(disk.getAllFiles()) if f.getName().startswith("shuffle_")}
    before = shuffles()
    numbers = stored(spark.range(1000).repartition(5, "id"), "numbers")
    deadline = time.time() + 20
    while (left := shuffles() - before) and time.time() < deadline:
        time.sleep(0.2)
    assert not left
    assert numbers.count() == 1000
