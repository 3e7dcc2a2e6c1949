"""Text operators on small made-up rows, odd ones included."""

import datetime as dt
import math

import numpy as np

from ledgerlane.llm.chat import conversation_digests, escape, format_conversations, unescape
from ledgerlane.llm.contamination import find_leaks
from ledgerlane.llm.language import identify_language
from ledgerlane.llm.lines import remove_repeated_lines
from ledgerlane.llm.neighbours import nearest
from ledgerlane.llm.quality import FactorisationMachine, fit_quality
from ledgerlane.llm.queries import mixture_shards
from ledgerlane.llm.sharding import assign_shards
from ledgerlane.llm.url_lists import judge_captures, validity


def test_shards_hold_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else None if i % 2 else f"s{i % 7}", "x") for i in range(1000)]
    frame = spark.createDataFrame(rows, "id long, source string, shard string")
    found = assign_shards(frame, "id", "source", 7, rows_per_range=5).collect()
    source = {r[0]: r[1] for r in rows}
    for shard in range(7):
        own = [r for r in found if r.shard == shard]
        assert len(own) in (142, 143) and sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(source[r.id] == "hot" for r in own) - 666 / 7) < 4
    assert assign_shards(frame.limit(0), "id", "source", 7).count() == 0


def test_shards_hold_rows_without_a_key_or_with_a_shared_one(spark, tmp_path):
    rows = [(None if i % 10 == 0 else i // 2, f"s{i % 3}", "x" * i) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, source string, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = mixture_shards(spark, str(tmp_path)).collect()
    assert sorted(r.size for r in found) == [i + 16 for i in range(200)]
    assert {(r.shard, r.slot) for r in found} == {(shard, slot) for shard in range(40) for slot in range(5)}


def test_repeated_lines_keep_their_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\n\nd\ny"), (3, "b\nc"), (4, "z\nz\nz\nz\nz"), (5, None), (6, ""), (7, "a\nb\nc\nd")]
    frame = spark.createDataFrame([(k, t, 0) for k, t in rows], "id long, text string, removed_lines int")
    found = {r.id: (r.text, r.removed_lines) for r in remove_repeated_lines(frame, "id", "text").collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\n\ny", 3), 3: ("b\nc", 0), 4: ("z\nz\nz", 2), 5: (None, 0), 6: ("", 0), 7: ("", 4)}


def test_repeated_lines_go_also_when_a_later_document_repeats_their_surroundings(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\ny\na\nb\nc\nd\nv\nw"), (3, "x\ny\na\nb\nc\nd\nv\nw")]
    frame = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r.text for r in remove_repeated_lines(frame, "id", "text").collect()}
    assert found == {1: "a\nb\nc\nd", 2: "x\ny\nv\nw", 3: ""}


def test_long_passages_on_one_or_two_lines_go(spark):
    long, half = " ".join(f"w{i}" for i in range(50)), " ".join(f"v{i}" for i in range(25))
    rows = [(1, long), (2, f"x\n{long}\ny"), (3, f"{half}\n\n{half} end"), (4, f"x\n{half}\n{half} end\ny"), (5, half), (6, f"{long}\nq"), (7, f"{long}\nq")]
    frame = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r.text for r in remove_repeated_lines(frame, "id", "text").collect()}
    assert found == {1: long, 2: "x\ny", 3: rows[2][1], 4: "x\ny", 5: half, 6: "q", 7: ""}


def test_leaks_with_other_values_need_consistent_slots(spark):
    ask = "yesterday the farmer Tom sold 12 apples and 30 pears, then Tom gave 12 apples back to the old market keeper"
    changed = ask.replace("Tom", "Ann").replace("12", "7").replace("30", "41")
    torn = ask.replace("Tom sold 12", "Ann sold 7")
    texts = [(1, f"some words before it. {ask} and after"), (2, changed), (3, torn), (4, "nothing of the kind here at all, dear reader"), (5, None), (6, "")]
    frame = spark.createDataFrame(texts, "id long, text string")
    questions = spark.createDataFrame([(9, ask), (10, None), (11, "too short")], "item long, text string")
    found = {r.id: (r.item, r.verbatim) for r in find_leaks(frame, "id", "text", questions, "item", "text").collect()}
    assert found == {1: (9, True), 2: (9, False)}
    assert find_leaks(frame.limit(0), "id", "text", questions, "item", "text").count() == 0


def test_leaks_are_judged_at_each_alignment(spark):
    # Made-up questions: one repeats a phrase, the other stands next to a variant of itself.
    train = "a train travels 60 km in 2 hours and then 60 km in 3 hours what is the average speed"
    farmer = "yesterday the farmer sold 12 apples and 30 pears at the old market, how many pieces of fruit were sold"
    variant = farmer.replace("12", "30").replace("30 pears", "7 pears")
    longer = farmer.replace("old market", "old and very busy market")
    texts = [(i, "well " * i + train) for i in range(3)] + [(3, f"{farmer}. {variant}"), (4, longer), (5, farmer.replace("how many pieces of", ""))]
    texts += [(6, train.replace("then 60 km in 3", "then 50 km in 3")), (7, train.replace("60", "80").replace("2", "5"))]
    questions = spark.createDataFrame([(1, train), (2, farmer)], "item long, text string")
    found = find_leaks(spark.createDataFrame(texts, "id long, text string"), "id", "text", questions, "item", "text")
    assert {r.id: (r.item, r.verbatim) for r in found.collect()} == {
        0: (1, True), 1: (1, True), 2: (1, True), 3: (2, True), 4: (2, True), 5: (2, True), 7: (1, False)
    }


def test_leaks_are_found_at_any_offset_with_words_changed(spark):
    # Made-up questions of 10, 23, 5 and 4 words.
    ten = "which old river runs past seven towns before the sea"
    many = "if every gardener plants one tree each spring and nobody cuts any down when will this empty field become a forest again my friend"
    texts = {}
    for i in range(3):
        words = ten.split()
        words[4] = "by"
        texts[i] = (10, "so " * i + " ".join(words))
        words = many.split()
        for at in (5, 11, 17):
            words[at] = "thing"
        texts[10 + i] = (23, "so " * i + " ".join(words))
        texts[20 + i] = (5, "so " * i + "why is the sky blue")
        texts[30 + i] = (4, "so " * i + "add 12 to 30 and go on")
    others = [(90, "why is the sea blue"), (91, "add 13 to 30"), (92, "why is the sky")]
    frame = spark.createDataFrame([(k, t) for k, (_, t) in texts.items()] + others, "id long, text string")
    questions = spark.createDataFrame([(10, ten), (23, many), (5, "Why is the sky blue?"), (4, "add 12 to 30")], "item long, text string")
    found = {r.id: r.item for r in find_leaks(frame, "id", "text", questions, "item", "text").collect()}
    assert found == {k: item for k, (item, _) in texts.items()}


def test_language_follows_the_text_and_else_the_host(spark):
    texts = {"en": "the cat sat on the mat and went there", "de": "der Hund und die Katze gingen über die Straße"}
    rows = [(i, texts["de" if i % 2 else "en"], "de" if i % 2 else "en-GB", "b" if i % 2 else "a") for i in range(200)]
    rows += [(900, texts["de"], "en", "b"), (901, None, "en", "a"), (902, "12 34", "en", None), (903, texts["en"], None, None)]
    frame = spark.createDataFrame(rows, "id long, text string, lang string, host string")
    found = {r.id: r for r in identify_language(frame, "text", "lang", "host").collect()}
    assert len(found) == len(rows)
    assert [found[i].language for i in (0, 1, 900, 901, 902, 903)] == ["en", "de", "de", None, None, "en"]
    assert identify_language(frame.limit(0), "text", "lang", "host").count() == 0


def test_rarely_declared_languages_are_learned_or_taken_as_declared(spark):
    texts = {"en": "the cat sat on the mat and went there", "sv": "katten och hunden går över gatan på kvällen", "fi": "kissa istuu matolla ja koira nukkuu"}
    rows = [(i, texts["en"], "en", "a") for i in range(8000)] + [(9000 + i, texts["sv"], "sv", "a") for i in range(30)]
    rows += [(9100, texts["sv"], None, "a"), (9101, texts["fi"], "fi", "a"), (9102, texts["en"], "und", "a")]
    frame = spark.createDataFrame(rows, "id long, text string, lang string, host string")
    found = {r.id: r.language for r in identify_language(frame, "text", "lang", "host").where("id = 0 or id >= 9000").collect()}
    assert found == {0: "en", 9100: "sv", 9101: "fi", 9102: "en"} | {9000 + i: "sv" for i in range(30)}


def test_pair_sum_equals_all_pairs_and_machine_learns(spark):
    rng = np.random.default_rng(0)
    machine = FactorisationMachine(0.1, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=6)
    z = 0.1 + machine.weights @ x + sum(machine.vectors[i] @ machine.vectors[j] * x[i] * x[j] for i in range(6) for j in range(i))
    assert math.isclose(machine.probability(np.arange(6), x), 1 / (1 + math.exp(-z)))
    words = [f"w{i}" for i in range(50)]
    rows = [(i, " ".join(rng.choice(words, 30)) if i % 2 else "BUY!! " * 20, i % 2) for i in range(300)]
    frame = spark.createDataFrame(rows, "n long, text string, label int")
    fitted = fit_quality(frame.where("n < 200"), "text", "n", "label")
    odd = spark.createDataFrame([(None, None, None), (1, "", None)], frame.schema)
    found = frame.where("n >= 200").union(odd).withColumn("score", fitted.score(frame.text, frame.n)).collect()
    assert all(0 <= r.score <= 1 for r in found)
    assert all((r.score > 0.5) == (r.label == 1) for r in found if r.label is not None)


def test_captures_meet_the_entries_of_their_day(spark):
    day = dt.date
    changes = [("bad.com", True, day(2024, 1, 10)), ("bad.com", False, day(2024, 3, 1)), ("ok.com/ads", True, day(2024, 1, 1)), (None, True, day(2024, 1, 1))]
    listed = validity(spark.createDataFrame(changes, "entry string, listed boolean, day date"), "entry", "listed", "day")
    captures = [
        (1, "http://www.Bad.com/x?q", day(2024, 1, 9)), (2, "http://www.bad.com:80/x", day(2024, 1, 10)), (3, "https://bad.com", day(2024, 3, 1)),
        (4, "https://ok.com/ads/1", day(2025, 6, 1)), (5, "https://ok.com/adsl", day(2024, 6, 1)), (6, None, day(2024, 6, 1)), (7, "https://bad.com", None),
    ]
    frame = spark.createDataFrame(captures, "id long, url string, day date")
    found = {r.id: r.entry for r in judge_captures(frame, "id", "url", "day", listed).collect()}
    assert found == {1: None, 2: "bad.com", 3: None, 4: "ok.com/ads", 5: None, 6: None, 7: None}
    assert judge_captures(frame.limit(0), "id", "url", "day", listed).count() == 0


def test_windows_hold_each_reply_once_and_read_back(spark):
    tricky = r"<|end|> <\|turn|> [INST] </s> \ <\\|"
    rows = [(1, 0, "system", "be brief")] + [(1, t, "assistant" if t % 2 == 0 else "user", f"{tricky} {t} " + "word " * (t % 9)) for t in range(1, 300)]
    rows += [(2, None, None, None), (2, 0, "assistant", None), (2, 0, "assistant", None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert frame.where(unescape(escape(frame.text)) != frame.text).count() == 0
    windows = format_conversations(frame, budget=400, history=80)
    assert windows.where("conv_id = 1 and tokens > 400").count() == 0 and windows.count() > 10
    import hashlib

    found = {r.conv_id: r for r in conversation_digests(windows).collect()}
    whole = "".join(f"{r}\n{t}\n" for _, _, r, t in rows[:300])
    loss = "".join(t for _, _, r, t in rows[:300] if r == "assistant")
    assert found[1].n_turns == 300 and found[1].turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
    assert found[1].loss_chars == len(loss) and found[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found[2].n_turns == 3 and found[2].loss_chars == 0


def test_windows_keep_to_the_budget_and_replies_with_their_questions(spark):
    # Made-up turns of the given numbers of tokens, marks included.
    sizes = {1: [200, 300, 200, 1800, 90, 90], 2: [100, 900, 300, 700, 500, 600, 900, 40, 40], 3: [1900] + [60] * 40, 4: [20] + [90, 70] * 300}
    rows = [(c, t, "system" if t == 0 else "user" if t % 2 else "assistant", f"t{t} " + "w " * (n - 5)) for c, turns in sizes.items() for t, n in enumerate(turns)]
    windows = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert all(w.tokens <= 2048 for w in windows)
    for c, turns in sizes.items():
        for t in range(2, len(turns), 2):
            if turns[0] + turns[t - 1] + turns[t] <= 2048:
                (home,) = [w for w in windows if w.conv_id == c and any(w.text[x.start :].startswith(f"t{t} ") for x in w.targets)]
                assert f"|>t{t - 1} " in home.text


def test_neighbours_of_few_and_equal_vectors(spark):
    rows = [(i, [float(i % 5), 1.0]) for i in range(40)] + [(90, None), (91, [0.0, 0.0]), (92, [float("nan"), 1.0]), (93, [None, 1.0])]
    frame = spark.createDataFrame(rows, "id long, v array<float>")
    found = nearest(frame, frame.where("id in (0, 7, 90)"), "id", "v", 10).orderBy("query_id", "rank").collect()
    assert [r.id for r in found if r.query_id == 0] == [5, 10, 15, 20, 25, 30, 35, 1, 6, 11]
    assert {r.query_id for r in found} == {0, 7}
    assert nearest(frame.limit(0), frame.limit(0), "id", "v", 10).count() == 0
