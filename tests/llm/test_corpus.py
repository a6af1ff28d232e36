"""Corpus operators against brute force on small rows. All texts are made up here."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import (
    character_models, decontaminate, language, line_rules, near_dedup, packing, quality, repeated_spans, token_files, toxicity, url_rules,
)
from tidewater.llm.tokenization import WordEncoder, tokenizer_file
from tidewater.session import shared_dir

ODD = [(None, None), (1, ""), (1, ""), (2, "one"), (None, "\n \n"), (3, "é á  b\t<|endoftext|> c. d,"), (4, "x" * 300_000)]
SCHEMA = "doc_id long, text string, key string, row int, lang string, source string"


def frame(spark, rows):
    """Documents with columns named like some that the operators use themselves."""
    return spark.createDataFrame([(i, t, "k", 7, None, None) for i, t in rows], SCHEMA)


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7))) for _ in range(n)]


def test_benchmark_is_found_with_two_changed_words_in_thirteen(spark):
    item = words(1, 30)
    changed = [w if k % 13 not in (4, 9) else "other" for k, w in enumerate(item)]
    broken = [w if k % 4 else "other" for k, w in enumerate(item)]
    docs = [(10, " ".join(words(2, 40) + item)), (11, " ".join(changed).upper()), (12, " ".join(broken)), (13, " ".join(item[:10]))]
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    found = decontaminate.overlaps(frame(spark, docs + ODD), bench)
    assert {(r.doc_id, r.item_id, r.word) for r in found.collect()} == {(10, 5, 40), (11, 5, 0)}
    kept = decontaminate.without_benchmark(frame(spark, docs + ODD), bench)
    assert kept.columns == frame(spark, []).columns and kept.count() == len(docs + ODD) - 2


def test_clean_namesakes_of_contaminated_documents_stay(spark):
    item = " ".join(words(1, 30))
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    docs = frame(spark, [(None, item), (None, "clean"), (1, item), (1, "clean too"), (2, None)])
    assert {(r.doc_id, r.text) for r in decontaminate.without_benchmark(docs, bench).collect()} == {(None, "clean"), (1, "clean too"), (2, None)}


def test_masks_meet_every_stretch_with_two_changes():
    from itertools import combinations

    for changed in combinations(range(decontaminate.WINDOW), decontaminate.WINDOW - decontaminate.AGREE):
        assert any(
            all(c == "0" or at + k not in changed for k, c in enumerate(mask))
            for mask in decontaminate.MASKS
            for at in range(decontaminate.WINDOW - len(mask) + 1)
        )


def test_repeated_words_and_common_lines(spark):
    text = "a b c d a b c\nsame line\nsame line\n\n#1 $ a b c d"
    counts = line_rules.text_counts(frame(spark, [(1, text), *ODD]).select("doc_id", "text")).collect()
    w = text.split()
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    assert tuple(counts[0])[1:] == (2, 1, len(w), sum(map(len, w)), len(again))
    assert [r.n_words for r in counts[1:]] == [len((t or "").split()) for _, t in ODD]
    menu = "this line stands in all pages of the host " * 8
    pages = [(i, menu + "\n" + " ".join(words(i, 60 if i else 5))) for i in range(30)]
    judged = line_rules.judge(frame(spark, pages), min_left=0.2)
    assert {r.doc_id for r in judged.where("common_chars > 300").select("row.doc_id").collect()} == set(range(30))
    assert all(menu not in r.text for r in line_rules.without_common_lines(judged).collect())


def test_a_line_is_common_on_hosts_of_any_size(spark):
    pages = [(i, ("menu of the host\n" if i < 25 else "") + " ".join(words(i, 9))) for i in range(600)]
    assert [r.n_docs for r in line_rules.common_lines(frame(spark, pages)).collect()] == [25]


def test_common_lines_count_as_often_as_they_stand(spark):
    menu, others = " ".join(words(90, 30)), [" ".join(words(91 + k, 30)) for k in range(3)]
    pages = [(i, "\n".join([menu, others[0], menu, others[1], menu, others[2], " ".join(words(i, 20))])) for i in range(25)]
    judged = line_rules.judge(frame(spark, pages + pages[:2])).select("row.doc_id", "common_chars", "base_failed", "kept").collect()
    assert {tuple(r)[1:] for r in judged} == {(3 * len(menu) + sum(map(len, others)), False, False)} and len(judged) == 27


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("b.a.com", "/x/", "allow"), ("a.com", "/x/y", "allow")]
    urls = ["http://c.A.com/x/1", "https://b.a.com/x/?q", "http://a.com/x/yz", "http://ba.com/x/", "http://a.com", "a.com/x/", None, ""]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id int, url string, host string")
    got = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    found = {r[0]: (r[1], r[2]) for r in got.select("row.page_id", "rule", "verdict").collect()}
    want = [("a.com/x/", "block"), ("b.a.com/x/", "allow"), ("a.com/x/y", "allow"), ("com/", "allow")] + [(None, "allow")] * 4
    assert [found[i] for i in range(len(urls))] == want


def test_near_copies_against_all_pairs(spark):
    base, rows = words(3, 120), list(ODD)
    for k in range(40):
        copy = list(base) if k % 2 else words(50 + k // 8, 90)
        copy[k % 60] = f"new{k}"
        rows.append((100 + k, " ".join(copy)))
    got = {r.doc_id: r.component_id for r in near_dedup.components(frame(spark, rows)).collect() if r.doc_id and r.doc_id >= 100}
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows if i and i >= 100}
    want = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                    want[a] = want[b] = min(want[a], want[b])
    assert got == want
    kept = near_dedup.without_near_copies(frame(spark, rows))
    assert kept.columns == frame(spark, []).columns and kept.where("doc_id >= 100").count() == len(set(want.values()))


def test_pairs_at_the_threshold_are_rarely_missed():
    assert [near_dedup.required_matches(s) for s in (0.8, 0.85, 0.0, 1.0)] == [26, 29, 1, near_dedup.COORDINATES]


def test_unrelated_texts_with_small_hashes_share_no_coordinate():
    """Sets whose smallest hashes differ only in their lower half, as in very long texts."""
    for k, (a, b) in enumerate(near_dedup._FACTORS):
        back = pow(int(a), -1, 2**64)
        marks = near_dedup._signatures([np.array([low * back % 2**64 ^ int(b)], np.uint64) for low in (5, 6, 2**31)])
        assert marks[:, k].tolist() == [5, 6, 2**31]


def test_repeated_passages_against_all_windows(spark):
    shared = " ".join(words(9, 60))
    rows = [(i, " ".join(words(20 + i, 30)) + shared[i : 260 + i] + "é" * i) for i in range(6)] + ODD[:-1] + [(50, "ab" * 400)]
    size, seen = 220, {}
    for n, (_, t) in enumerate(rows):
        raw = (t or "").encode()
        for p in range(len(raw) - size + 1):
            seen.setdefault(raw[p : p + size], []).append((n, p))
    covered = {}
    for places in seen.values():
        for n, p in places if len(places) > 1 else ():
            covered.setdefault(rows[n][0], set()).update(range(p, p + size))
    docs = frame(spark, rows)
    found = repeated_spans.repeated(docs, size).join(docs.select("doc_id", near_dedup.row_key().alias("key")), "key").collect()
    assert {r.doc_id: {p for s in r.spans for p in range(s.start, s.end)} for r in found} == covered


def test_short_passages_stay(spark):
    long, short = " ".join(words(31, 60)), " ".join(w * 3 for w in words(32, 20))
    rows = [(i, " ".join([*words(40 + i, 30), part, *words(60 + i, 30)])) for i, part in enumerate((long, long, short, short))]
    left = {r.doc_id: r.text for r in repeated_spans.without_repeats(frame(spark, rows), min_bytes=200, min_words=51).collect()}
    assert [long in left[0], long in left[1], left[2], left[3]] == [False, False, rows[2][1], rows[3][1]]


def test_long_texts_repeat_nothing_at_the_borders_of_their_parts(spark):
    part, rng = repeated_spans.PART_BYTES, random.Random(8)
    alone, copied = ("".join(rng.choices("abcdefgh ", k=2 * part + 5000)) for _ in range(2))
    rows = [(1, alone), (2, copied), (3, copied[part - 300 : part + 500])]
    docs = frame(spark, rows)
    found = repeated_spans.repeated(docs).join(docs.select("doc_id", near_dedup.row_key().alias("key")), "key").collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {2: [(part - 300, part + 500)], 3: [(0, 800)]}


def test_removing_repeats_leaves_no_suffixes_or_shuffle_files_on_the_disks(spark):
    def files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        shuffles = {blocks.apply(i).getName() for i in range(blocks.size())}
        return {f for f in shuffles if f.startswith("shuffle_")}, {f for f in os.listdir(shared_dir(spark)) if f.startswith("suffixes")}

    same = " ".join(words(9, 80))
    docs = frame(spark, [(i, " ".join(words(70 + i, 30)) + same) for i in range(4)])
    shuffles, suffixes = files()
    repeated_spans.without_repeats(docs, min_bytes=200)  # stores what it found
    for _ in range(50):  # Spark removes the files in the background
        if files()[0] <= shuffles:
            break
        time.sleep(0.1)
    assert files()[0] <= shuffles and files()[1] == suffixes


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_files_and_packing_round_trip(spark, tmp_path, name):
    from tokenizers import Tokenizer

    path, rows = tokenizer_file(name), [*ODD[:-1], *[(10 + i, " ".join(words(i, 400)) + ". It's, so.") for i in range(12)]]
    rows += [(40, "İzmir ΟΔΟΣ οδος ʹ Ωm naïve e\u0301te ԱԲԳ 你好 ſo ǅ straße"), (41, "İzmir naïve ǅ ʹa Ωm"), (42, "İstanbul")]
    tokenizer = Tokenizer.from_file(path)
    ids = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in rows]
    assert [np.frombuffer(x, "<u2").tolist() for x in WordEncoder(path).encode([t for _, t in rows])] == [x[:-1] for _, x in ids]
    parts = token_files.write(frame(spark, rows), path, str(tmp_path / "ids"), end_id=2)
    got = sorted(token_files.read(parts, str(tmp_path / "ids")).collect(), key=lambda r: r.start)
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got]])[:-1].tolist()
    crc = lambda x: zlib.crc32(np.array(x, "<u4").tobytes())
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == sorted((i or 0, len(x), crc(x)) for i, x in ids)
    pieces = packing.pack(frame(spark, rows).coalesce(1), path, size=256, end_id=2).collect()
    filled = {}
    for p in pieces:
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 256 and sum(filled.values()) == sum(len(x) for _, x in ids)
    known = dict(ids[6:])
    assert all(p.ids_crc32 == crc(known[p.doc_id][p.start : p.start + p.length]) for p in pieces if p.doc_id in known and p.doc_id >= 10)


def test_cuts_cost_as_little_as_any_choice():
    rng = random.Random(4)
    for _ in range(30):
        at = sorted(rng.sample(range(1, 40), 12)) + [40]
        pens = [rng.choice([0, 2, 5]) for _ in at]
        best = {0: 0}
        for j, p in enumerate(at):
            best[p] = min((c + pens[j] + 12 - (p - q) for q, c in best.items() if p - 12 <= q < p), default=1e9)
        if max(best.values()) < 1e9:
            chosen = packing.cuts(at, pens, 12)
            assert best[40] == sum(pens[at.index(b)] + 12 - (b - a) for a, b in zip([0, *chosen], chosen))


def test_models_on_held_out_rows(spark, data_root):
    from tidewater.llm import queries

    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    right = "avg(cast({} = {} as int))"
    found = queries.document_languages(spark, folder).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.selectExpr(right.format("lang_pred", "lang")).first()[0] > 0.99
    found = queries.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.selectExpr(right.format("predicted", "quality")).first()[0] > 0.98
    found = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.selectExpr(right.format("predicted", "toxic")).first()[0] > 0.95


def test_quality_needs_little_memory_for_many_short_texts():
    import tracemalloc

    data, offsets = np.frombuffer(b"Two words" * 10_000, np.uint8), np.arange(10_001) * 9
    model = quality.QualityModel(np.ones((quality.GRAMS, len(quality.SHARES))), 0.0, 1.0, -3.0)
    tracemalloc.start()
    assert np.allclose(model.scores(data, offsets), model.scores(data[:9], offsets[:2]))
    assert tracemalloc.get_traced_memory()[1] < 100e6
    tracemalloc.stop()


def test_disguised_words_are_restored_with_their_borders(spark):
    # Made-up sentences; the insult stands for what the model has to find.
    plain = ["what a idiot", "you idiot", "what a good day", "you are a good friend", "that is an idiot", "are you there"] * 5
    models = character_models.fitted(character_models.counted(frame(spark, list(enumerate(plain))), F.lit("all")))
    restorer = toxicity.Restorer(models["all"])
    hidden = ["what a i d i o t", "y o u i d i o t", "you 1d" + "i" * 60 + "0t", "y.o.u a-r-e a g o o d f r i e n d " + "y o u " * 20]
    want = ["what a idiot", "you idiot", "you idiot", "you are a good friend" + " you" * 20]
    assert [restorer.text(t).strip() for t in hidden] == want


def test_letters_are_told_by_their_whole_code_point(spark):
    docs = frame(spark, [(1, "\U0001F914\U0001F923 \U0001F9E0"), (2, "\U00020000\U00020001"), (3, "some words")]).drop("lang")
    found = language.identify(docs, language.learn(docs.selectExpr("*", "'en' as lang"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "en", 3: "en"}


def test_models_take_odd_rows_and_empty_tables(spark):
    docs, labels = frame(spark, ODD), spark.createDataFrame([(1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    for rows in (docs, docs.limit(0)):
        n = rows.count()
        assert language.identify(rows, language.learn(rows)).where("lang_pred = 'und'").count() == n
        assert quality.score(rows, quality.learn(rows, labels)).where("score between 0 and 1").count() == n
        assert toxicity.score(rows, toxicity.learn(rows, labels)).where("score between 0 and 1").count() == n
        assert near_dedup.components(rows).count() == n
        assert repeated_spans.without_repeats(rows).count() == n
