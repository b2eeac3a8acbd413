"""Operators on documents against brute force. All texts are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlake.llm import context_tree, decontamination, fuzzy_lines, fuzzy_simhash, golay, language_id, linking
from flowlake.llm import quality_rules, sharding, source_mix, text_scoring
from flowlake.llm.linking import connected_components
from flowlake.session import work_root

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, n_words string, score string"


def prose(seed: int, n: int, vocabulary: str = "aeioulnrst") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(vocabulary, k=r.randint(1, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain texts with copies, near-copies, NULLs, blanks, one long text and clashing column names."""
    texts = [prose(k, 60 + k) for k in range(40)]
    texts += [texts[0]] * 5 + [texts[1] + " end", texts[2].upper(), None, "", " \n\t", "one", "x y z " * 40, prose(99, 30_000)]
    texts += ["same line of text here\nother line\nsame line of text here", "naïve café é 你好 #1 & <b>"]
    rows = [(k, t, None if k % 9 == 4 else "xx", None if k % 7 == 3 else f"s{k % 3}", "a", "b", "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_measures_of_quality_rules(docs):
    for r in quality_rules.measure_texts(docs.select("doc_id", F.col("text").alias("t")).withColumn("text", F.col("t"))).collect():
        words = WORD.findall(r.t or "")
        windows = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (r.t or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", r.t or ""))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_quality_rules_keep_usual_documents_and_columns(spark, docs, empty):
    usual = [(k, prose(k, 80), "xx", "s") for k in range(300)]
    odd = [(300, "#" + " ##".join(prose(1, 90).split()), "xx", "s"), (301, "too short", "xx", "s"), (302, None, None, None)]
    made = spark.createDataFrame(usual + odd, "doc_id long, text string, lang string, source string")
    kept = quality_rules.keep_good_documents(made)
    assert kept.columns == made.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(300))
    assert quality_rules.keep_good_documents(docs).columns == docs.columns
    assert quality_rules.keep_good_documents(empty).count() == 0


def test_quality_rules_hold_in_a_source_that_is_one_third_junk(spark):
    junk = lambda k: " ".join(f"#{w}$%" for w in prose(k, 80).split())
    rich = lambda k: " ".join(w + "&" * (j % 2) for j, w in enumerate(prose(k, 80).split()))  # symbols are usual in this source
    rows = [(k, junk(k) if k % 3 == 0 else prose(k, 80), "xx", "mixed") for k in range(450)]
    more = [(k, prose(k, 80), "xx", "plain") for k in range(450, 1100)] + [(k, rich(k), "xx", "rich") for k in range(1100, 1350)]
    for made in (rows, rows + more):
        kept = quality_rules.keep_good_documents(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
        assert sorted(r.doc_id for r in kept.collect()) == [r[0] for r in made if r[3] != "mixed" or r[0] % 3]


def test_words_that_differ_in_a_bit_share_a_codeword():
    r = np.random.default_rng(3)
    word = r.integers(0, 1 << 23, 500)
    for bit in range(23):
        near = golay.nearby_codewords(word ^ 1 << bit)
        assert (golay.nearby_codewords(word)[:, :1] == near).any(axis=1).all()


def test_all_fingerprints_within_four_bits_share_a_key():
    r = np.random.default_rng(4)
    signs = r.integers(-(2**63), 2**63 - 1, 400)
    for n in range(5):
        flips = np.array([sum(1 << int(b) for b in r.choice(64, n, replace=False)) for _ in signs], np.uint64)
        other = (signs.view(np.uint64) ^ flips).view(np.int64)
        assert all(set(a) & set(b) for a, b in zip(fuzzy_simhash._keys(signs).tolist(), fuzzy_simhash._keys(other).tolist(), strict=True))


def brute_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(signs: dict[int, int], bits: int) -> dict[int, int]:
    group = {k: k for k in signs}
    changed = True
    while changed:
        changed = False
        for a in signs:
            for b in signs:
                if (signs[a] ^ signs[b]).bit_count() <= bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_near_duplicate_documents(docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect()}
    signs = {k: brute_fingerprint(t) for k, t in texts.items()}
    groups = brute_groups(signs, 4)
    found = fuzzy_simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all((r.fingerprint, r.component_id) == (f"{signs[r.doc_id]:016x}", groups[r.doc_id]) for r in found)
    kept = fuzzy_simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))
    assert fuzzy_simhash.near_duplicates(empty).count() == 0


def test_rows_are_removed_one_by_one_though_ids_repeat_or_are_null(spark):
    a, b, c, item = prose(21, 80), prose(22, 80), prose(23, 80), prose(24, 40)
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, prose(25, 80))]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = lambda df: Counter((r.doc_id, r.text) for r in df.collect())
    assert pairs(fuzzy_simhash.keep_one_of_each(made)) == Counter([rows[0], rows[3], rows[4], rows[6]])

    leaking = spark.createDataFrame([*rows, (None, item), (2, f"{item} {b}")], made.schema)
    bench = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert pairs(decontamination.keep_clean_documents(leaking, bench)) == Counter(rows)

    lines = [(None, f"{a}\n{b}"), (None, f"{c}\n{item}"), (3, f"{item}\n{a}"), (3, f"{prose(26, 30)}\n{prose(27, 30)}")]
    left = fuzzy_lines.without_repeated_lines(spark.createDataFrame(lines, made.schema))
    assert pairs(left) == Counter([*lines[:2], (3, ""), lines[3]])


def test_stages_on_stored_tables_leave_no_copy_of_the_texts(spark, docs, workdir):
    item = prose(7, 20)
    docs.union(spark.createDataFrame([(900, f"{prose(31, 70)} {item}", "xx", "s1", "a", "b", "c")], SCHEMA)).write.parquet(f"{workdir}/docs")
    stored, bench = spark.read.parquet(f"{workdir}/docs"), spark.createDataFrame([(5, item)], "item_id long, text string")
    root = Path(work_root(spark).removeprefix("file:"))
    size = lambda folder: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    stages = [
        quality_rules.keep_good_documents,
        fuzzy_simhash.keep_one_of_each,
        lambda rows, **how: decontamination.keep_clean_documents(rows, bench, **how),
        source_mix.in_mixed_order,
    ]
    for stage in stages:
        before = size(root)
        found = stage(stored, stored=True)
        rows = Counter(found.collect())
        assert size(root) - before < size(Path(workdir)) / 4
        assert rows == Counter(stage(stored).collect()) and found.columns == docs.columns


def test_groups_of_many_near_fingerprints_lose_no_link(spark):
    r = random.Random(5)
    signs = set()
    for _ in range(6):
        centre = r.getrandbits(64)
        for _ in range(60):
            signs.add(centre ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 5))))
    signed = {s - (1 << 64) if s >> 63 else s: s for s in signs}
    rows = spark.createDataFrame([(s,) for s in signed], "sign long")
    close = lambda a, b: fuzzy_simhash.differing_bits(a, b) <= 4
    named = {x.node: x.component for x in fuzzy_simhash.near_groups(fuzzy_simhash.golay_keys(rows), close).collect()}
    assert {k: named.get(k, k) for k in signed} == brute_groups(signed, 4)


def test_pairs_that_share_a_key_by_chance_are_not_kept(spark, monkeypatch):
    written = {}
    keep = lambda df, name: written.setdefault(name, df.localCheckpoint())
    monkeypatch.setattr(linking, "materialize", lambda df, name: keep(df, name) if name == "shared_keys" else df.localCheckpoint())
    by_chance = [(k, 2 * k + j, j * 0xFFFF) for k in range(50) for j in range(2)]
    near = [(50, 200, 0), (50, 201, 1), (51, 300, 0), (51, 301, 0xFFFF), (51, 302, 0xFFFE)]
    keyed = spark.createDataFrame(by_chance + near, "key long, node long, sign long")
    groups = linking.near_groups(keyed, lambda a, b: fuzzy_simhash.differing_bits(a, b) <= 4)
    assert {r.node: r.component for r in groups.collect()} == {200: 200, 201: 200, 301: 301, 302: 301}
    assert written["shared_keys"].count() == 4


def test_long_chains_form_one_component(spark):
    nodes = list(range(200))
    random.Random(6).shuffle(nodes)
    edges = [*zip(nodes, nodes[1:], strict=False), (500, 501), (501, 500), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_benchmark_passages(spark, docs, empty):
    item = prose(1000, 40)
    edited = item[:50] + "Q" + item[51:120] + item[122:]
    texts = [f"{prose(1, 50)} {item} {prose(2, 9)}", f"{prose(3, 70)}\n{edited.upper()}", item[: len(item) // 2] + prose(4, 90), item, None, ""]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(5, item), (6, None), (7, "short"), (8, prose(1001, 30)), (None, item)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.benchmark_passages(made, bench).collect()}
    assert found == {(d, i): e for d, e in ((0, 0), (1, 3), (3, 0)) for i in (5, None)}
    assert decontamination.keep_clean_documents(docs, bench).count() == docs.count()
    assert decontamination.benchmark_passages(empty, bench).count() == 0
    assert decontamination.benchmark_passages(made, bench.where("false")).count() == 0


def test_mix_stays_within_a_block_of_the_weights(spark, docs, empty):
    rows = [(k, "a" if k < 700 else "b" if k < 900 else None) for k in range(1000)]
    made = spark.createDataFrame(rows, "doc_id long, source string")
    weights = {"a": 0.5, "b": 0.3, None: 0.2}
    mixed = source_mix.mix_sources(made, weights, block_docs=10).orderBy("position").collect()
    assert [r.position for r in mixed] == list(range(len(mixed)))
    assert {r.doc_id for r in mixed} == set(range(1000))
    blocks = [r.source for r in mixed[::10]]
    for source, weight in weights.items():
        ahead = np.cumsum([b == source for b in blocks]) - weight * np.arange(1, len(blocks) + 1)
        assert abs(ahead).max() < 1
    times = Counter(r.doc_id for r in source_mix.in_mixed_order(docs).collect())
    assert set(times) == {r.doc_id for r in docs.collect()} and source_mix.in_mixed_order(docs).columns == docs.columns
    assert source_mix.mix_sources(empty).count() == 0


def test_long_mix_of_uneven_weights_stays_within_a_block(spark, monkeypatch):
    weights = [0.02687, 0.00007, 0.61306, 0.36]
    plan = np.fromiter(source_mix.mix_plan(weights, [1000, 2, 20_000, 9000]), int)
    for s, weight in enumerate(weights):
        ahead = np.cumsum(plan == s) - weight * np.arange(1, len(plan) + 1)
        assert abs(ahead).max() < 1
    monkeypatch.setattr(source_mix, "PLAN_BLOCKS", 1000)
    made = spark.range(6003).selectExpr("id as doc_id", "if(id < 3, 'tiny', if(id < 1700, 'b', 'a')) as source")
    weights = {"tiny": 0.0005, "b": 0.2995, "a": 0.7}
    mixed = source_mix.mix_sources(made, weights, block_docs=1).orderBy("position").toPandas()
    assert list(mixed.position) == list(range(len(mixed))) and mixed.doc_id.nunique() == 6003
    for source, weight in weights.items():
        assert abs(np.cumsum(mixed.source == source) - weight * np.arange(1, len(mixed) + 1)).max() < 1


def test_written_files_follow_the_order_of_the_mix(spark, workdir):
    made = spark.range(4000).selectExpr("id as doc_id", "if(id < 2800, 'a', 'b') as source")
    weights = {"a": 0.6, "b": 0.4}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        source_mix.in_mixed_order(made, weights).write.parquet(f"{workdir}/mix")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(workdir, "mix").glob("part-*.parquet"))
    sources = np.concatenate([pq.read_table(f)["source"].to_numpy(zero_copy_only=False) for f in files])
    assert len(files) > 1
    for source, weight in weights.items():
        ahead = np.cumsum(sources == source)[15::16] / 16 - weight * np.arange(1, len(sources) // 16 + 1)
        assert abs(ahead).max() < 1


def test_shards_have_equal_sizes_though_one_key_holds_most(spark, empty):
    r = random.Random(7)
    rows = [(1 if k < 900 else r.getrandbits(60), k, r.randint(1, 50)) for k in range(2000)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "key long, tie long, size long"), shards=6).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 6 and sizes.max() - sizes.min() <= 100 and len(placed) == 2000
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert sharding.shard_by_bytes(spark.createDataFrame([], "key long, tie long, size long")).count() == 0


def test_languages_of_held_out_texts(spark, empty):
    letters = {"one": "aeioulnrst", "two": "bcdaeghkmö", "three": "абвгдеийкл"}
    rows = [(k, prose(k, 40, letters[lang]), lang) for k, lang in enumerate(list(letters) * 40)]
    rows += [(900, None, "one"), (901, "12 #!", "two"), (902, prose(3, 20, letters["two"]), None)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(made, F.col("doc_id") % 4 == 2).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows[:120])
    assert [found[k].lang_pred for k in (900, 901, 902)] == ["und", "und", "two"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language_id.identify_languages(empty, F.lit(False)).count() == 0


def plain_tree(grams: Counter, depth: int, context: bytes, prefix: int, bits: int):
    """Counts and weighted log probability of a node, by the definition of context-tree weighting."""
    inside = {g: n for g, n in grams.items() if g[:-1].endswith(context) and g[-1] >> 8 - bits == prefix}
    ones = sum(n for g, n in inside.items() if g[-1] >> 7 - bits & 1)
    zeros = sum(inside.values()) - ones
    own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    if len(context) == depth:
        return zeros, ones, own, own, None
    below = sum(plain_tree(grams, depth, c + context, prefix, bits)[3] for c in {g[depth - len(context) - 1 : depth - len(context)] for g in inside})
    return zeros, ones, own, float(np.logaddexp(own, below) - math.log(2)), below


def plain_one(grams: Counter, depth: int, context: bytes, prefix: int, bits: int, used: int = 0) -> float:
    zeros, ones, own, _, below = plain_tree(grams, depth, context[depth - used :], prefix, bits)
    if zeros + ones == 0:
        return 0.5
    estimate = (ones + 0.5) / (zeros + ones + 1)
    if below is None:
        return estimate
    weight = 1 / (1 + math.exp(below - own))
    return weight * estimate + (1 - weight) * plain_one(grams, depth, context, prefix, bits, used + 1)


def test_scores_follow_context_tree_weighting(spark):
    train, other = ["abracadabra abra", "cadabra", None], ["abraxas", ""]
    rows = [(k, t, k < 3) for k, t in enumerate(train + other)]
    made = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    found = {r.doc_id: r for r in text_scoring.score_texts(made, F.col("training")).collect()}
    depth = context_tree.DEPTH
    pad = context_tree.END * depth
    spelled = {k: pad + (t or "").encode() + context_tree.END for k, t, _ in rows}
    grams = Counter(spelled[k][i - depth : i + 1] for k in range(3) for i in range(depth, len(spelled[k])))
    counts = Counter(w for t in train for w in [*(t or "").split(), None])
    n, v = sum(counts.values()), len(counts)
    for k, text, _ in rows:
        total = 0.0
        for i in range(depth, len(spelled[k])):
            for bit in range(8):
                one = plain_one(grams, depth, spelled[k][i - depth : i], spelled[k][i] >> 8 - bit, bit)
                total += math.log10(one if spelled[k][i] >> 7 - bit & 1 else 1 - one)
        words = [*(text or "").split(), None]
        assert found[k].score == pytest.approx(total, rel=1e-4)
        assert found[k].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert (found[k].n_tokens, found[k].n_known) == (len(words), sum(counts[w] > 0 for w in words))


def test_surprises_have_finite_scores_however_much_was_trained_on(spark):
    usual = b"\xff" * 4 + b"a"  # 400 million texts begin with an a, and a b follows each
    grams = [int.from_bytes(usual + b"b", "big"), int.from_bytes(b"\xff" * 5 + b"a", "big")]
    counts = spark.createDataFrame([(text_scoring.GRAM, g, 400_000_000) for g in grams], "kind int, key long, n long")
    model = context_tree.Model(*text_scoring._model_slice(text_scoring.train(counts), 0, 1))
    surprise = [int.from_bytes(usual + bytes([other]), "big") for other in (0x20, ord("`"), 0xC3)]
    logs = model.log10(np.array([*grams, *surprise], np.int64))
    assert np.isfinite(logs).all()
    assert (logs[:2] > -0.01).all() and (logs[2:] < -5).all() and (logs[2:] > -40).all()


def test_scores_in_slices_equal_those_in_one(spark, docs, empty, monkeypatch):
    unnamed = [(None, prose(31, 50)), (None, prose(32, 9)), (7, prose(33, 70)), (7, None)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(unnamed, "doc_id long, text string"))
    rule = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    assert zlib.crc32(b"5") % 7 != 2
    in_order = lambda: sorted(text_scoring.score_texts(docs, rule).collect(), key=lambda r: (r.doc_id or -1, r.n_tokens, r.score))
    whole = in_order()
    monkeypatch.setattr(text_scoring, "SLICE_NODES", 40_000)
    monkeypatch.setattr(text_scoring, "FREQUENT_WORDS", 50)
    for r, one in zip(in_order(), whole, strict=True):
        assert (r.doc_id, r.n_tokens, r.n_known) == (one.doc_id, one.n_tokens, one.n_known)
        assert r.score == pytest.approx(one.score, rel=1e-6)
        assert r.base_score == pytest.approx(one.base_score)
    assert len(whole) == docs.count()
    assert text_scoring.score_texts(empty, F.lit(True)).count() == 0


def test_repeated_lines(spark, docs, empty):
    long = prose(11, 60)
    texts = [f"{long}\nonly here {prose(12, 9)}", f"{prose(13, 12)}\n\n{long.upper()}", f"{long} x", None, "", f"tail {prose(14, 5)}\n{long}"]
    made = spark.createDataFrame([(k, t, "a") for k, t in enumerate(texts)], "doc_id long, text string, dropped string")
    found = {r.doc_id: r.dropped for r in fuzzy_lines.repeated_lines(made).collect()}
    assert found[0] == [] and found[1] == [2] and found[5] == [1]
    left = {r.doc_id: r.text for r in fuzzy_lines.without_repeated_lines(made).collect()}
    assert left[0] == texts[0] and left[1] == texts[1].rsplit("\n", 1)[0] and left[3] is None and left[4] == ""
    assert fuzzy_lines.without_repeated_lines(docs).columns == docs.columns
    assert fuzzy_lines.repeated_lines(empty).count() == 0


def test_only_lines_to_be_compared_are_written(spark, monkeypatch):
    written, write = [], fuzzy_lines.materialize

    def noted(df, name):
        found = write(df, name)
        written.extend(r.line for r in found.select("line").collect()) if "line" in found.columns else None
        return found

    monkeypatch.setattr(fuzzy_lines, "materialize", noted)
    long = prose(41, 60)
    made = spark.createDataFrame([(k, f"{prose(50 + k, 40)}\n{long}{' x' * (k == 3)}") for k in range(6)], "doc_id long, text string")
    assert {r.doc_id: r.dropped for r in fuzzy_lines.repeated_lines(made).collect()}[5] == [1]
    assert set(written) <= {long, f"{long} x"}


def test_texts_without_letters_have_no_language_vector():
    encoder = language_id.Encoder(64)
    assert all(encoder.vector(text) is None for text in (None, "", "123 !?", "❤️ 123", "́"))
    assert encoder.vector("é") is not None
    together, apart = language_id.Encoder(64), language_id.Encoder(64)
    apart.vector("ab")
    assert (together.vector("abc é") == apart.vector("abc é")).all()
