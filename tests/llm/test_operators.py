"""Text operators against brute force, round trips and laws, on small rows made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from basketry.llm import (exact, languages, mixing, packing, pseudonyms, queries, sharding,
                          similar_sets, token_counts, token_files, vectors)
from basketry.llm.shingles import shingle_set
from basketry.session import scratch_path
from tests.oracle import assert_same

SCHEMA = "doc_id long, text string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls, empty and blank texts, copies in other case, near copies, a repeated row, odd spacing."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=n)) for n in (3, 8, 40, 90, 3000)]
    near = base[3].split()
    near[10] = "changed"
    texts = [None, "", " \n\t", *base, base[1].upper(), base[2], " ".join(near), " a  b\n\nc ",
             "é È 日本 😀", "x" * 3000, "one two", "one two",
             "a <|endoftext|> b<|endoftext|>c  <|endoftext|>"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA).cache()


def test_shards_are_even_and_reproducible(docs):
    def places(table):
        return sorted(sharding.shuffle_into_shards(table, "doc_id", 4, seed=3)
                      .select("doc_id", "shard", "slot", "row").collect())

    got = places(docs)
    assert got == places(docs.repartition(7))
    sizes = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), "doc_id", 4).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(queries.mark_exact_copies(spark, root), queries.MARK_EXACT_COPIES_SQL, root)


def test_exact_copies_when_tables_spill(docs):
    want = sorted(map(str, exact.mark_duplicates(docs).collect()))
    assert sorted(map(str, exact.mark_duplicates(docs, table_bytes=500).collect())) == want
    kept = exact.drop_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [(r.text or "").lower() for r in kept.collect()]
    assert len(texts) == len(set(texts))


def test_token_files_give_back_every_document(spark, docs):
    tokenizer = queries.read_tokenizer(queries.WORD_TOKENIZER)
    plain = Tokenizer.from_str(tokenizer)
    folder = scratch_path(spark, "tokens")
    index = token_files.write_token_files(docs, folder, tokenizer, 1)
    got = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist()
           for r in token_files.read_token_files(index, folder).collect()}
    assert got == {r.doc_id: [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
                   for r in docs.collect()}
    one = token_files.read_token_files(index.where("doc_id = 5"), folder).collect()
    assert [r.doc_id for r in one] == [5]


def test_damaged_frame_is_reported(tmp_path):
    path = str(tmp_path / "t.zst")
    writer = token_files.TokenWriter(path)
    writer.add(np.arange(100, dtype=np.uint32))
    writer.table[0] = (*writer.table[0][:2], 1)
    writer.close()
    with pytest.raises(token_files.CorruptFrame):
        token_files.TokenReader(path).read(0)


def test_packing_holds_each_id_once(docs):
    tokenizer = queries.read_tokenizer(queries.BYTE_TOKENIZER)
    plain = Tokenizer.from_str(tokenizer)
    rows = packing.pack_documents(docs, tokenizer, 0, window=64).collect()
    ids = {r.doc_id: np.array([*plain.encode(r.text or "").ids, 0], "<u4")
           for r in docs.collect()}
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert fill.get(r.sequence_id, 0) == r.offset
        fill[r.sequence_id] = r.offset + r.length
        part = ids[r.doc_id][r.start:r.start + r.length].tobytes()
        assert part == bytes(r.ids) and zlib.crc32(part) == r.ids_crc32
    total = sum(len(ids[r.doc_id]) for r in docs.collect())
    assert sum(fill.values()) == total and max(fill.values()) <= 64
    assert len(fill) <= total // 64 + 2


def test_similar_texts_match_brute_force(docs):
    rows = [(r.doc_id, set(shingle_set(r.text).tolist())) for r in docs.collect()]
    root = {i: i for i, _ in rows}
    for _ in rows:
        for i, x in rows:
            for j, y in rows:
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    root[i] = root[j] = min(root[i], root[j])
    got = similar_sets.similar_texts(docs).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(s), root[i]) for i, s in rows)
    assert similar_sets.drop_similar(docs).columns == docs.columns


def test_similar_sets_always_share_an_entry():
    rng = np.random.default_rng(1)
    for size in [*range(3, 40), 100, 777, 4000]:
        for _ in range(20):
            whole = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            # The most that two similar sets of this size can differ by.
            other = np.sort(rng.permutation(whole)[:-(-3 * len(whole) // 4)])
            if len(other) < len(whole):
                assert np.intersect1d(similar_sets.entries(whole), similar_sets.entries(other)).size


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(300, 16))
    points[100:140] = points[0] + rng.normal(size=(40, 16)) * 0.1
    points[200:210] = points[1]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] * 16), (904, [1.0])]
    short = [(i, [1.0, 2.0, i / 1000]) for i in (801, 802, 803)]
    table = spark.createDataFrame([*enumerate(points.tolist()), *odd, *short],
                                  "vec_id long, embedding array<double>")
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.THRESHOLD).sum(1) - 1
    got = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == links.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert {got[i].component_id for i in range(200, 210)} == {1}
    assert {(got[i].n_links, got[i].component_id) for i, _ in short} == {(2, 801)}


def test_dense_groups_are_found_in_small_slices(monkeypatch):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(300, 16)),
                             rng.normal(size=16) + rng.normal(size=(500, 16)) * 0.1])
    unit = vectors._unit(points[rng.permutation(len(points))])
    graph = vectors.Graph(unit.astype(np.float32))
    monkeypatch.setattr(vectors, "BEAM_CELLS", 60_000)
    found = [np.stack(pairs, 1) for pairs in vectors.partners(graph, unit, unit, 0.95)]
    want = np.argwhere(unit @ unit.T >= 0.95)
    got = np.unique(np.concatenate(found), axis=0)
    assert len(got) >= 0.999 * len(want) and set(map(tuple, got)) <= set(map(tuple, want))


def test_few_vectors_are_compared_to_find_partners():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(20_000, 32))
    points[10_000:] = points[:10_000] + rng.normal(size=(10_000, 32)) * rng.uniform(0, 0.35, (10_000, 1))
    unit = vectors._unit(points[rng.permutation(len(points))])
    single = unit.astype(np.float32)
    graph, some = vectors.Graph(single), unit[:2000]
    found = {pair for pairs in vectors.partners(graph, unit, some, 0.95) for pair in zip(*map(np.ndarray.tolist, pairs))}
    want = set(map(tuple, np.argwhere(some @ unit.T >= 0.95).tolist()))
    assert found <= want and len(found) >= 0.99 * len(want)
    centres, _ = graph.opened(single[:2000], vectors.audited_beam(graph, single[:2000], 0.95))
    assert np.diff(graph.starts)[centres].sum() < 0.05 * 2000 * len(unit)


@pytest.mark.parametrize("byte_pieces", [True, False])
def test_piece_counts_match_the_tokenizer(byte_pieces):
    pieces = [("▁", -3.0), ("▁a", -4.0), ("a", -4.0), ("b", -4.0), ("ab", -8.0), ("▁ab", -8.0),
              ("ba", -7.0), ("bab", -12.0), ("aa", -8.0)]
    known = [("<unk>", -99.0), *pieces]
    if byte_pieces:
        known += [(f"<0x{i:02X}>", -99.0) for i in range(256)]
    plain = Tokenizer(models.Unigram(known, 0, byte_pieces))
    plain.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex("[ \\t\\n\\r]+"), "removed"),
        pre_tokenizers.Metaspace(prepend_scheme="always")])
    counter, rng = token_counts.PieceCounter(pieces, byte_pieces), random.Random(3)
    for _ in range(500):
        text = "".join(rng.choices("aabb é\n", k=rng.randrange(12)))
        if not byte_pieces or "é" not in text:
            assert counter.text(text) == len(plain.encode(text).ids), text
    assert counter.text(None) == 0


def test_languages_of_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = queries.predict_languages(spark, root)
    lang = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "text")
    rows = found.join(lang, "doc_id").where("held_out").collect()
    known = [r for r in rows if r.lang and r.text]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known)
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.lang_pred == languages.UNKNOWN for r in rows if not r.text)


def test_every_text_with_a_letter_has_a_language(spark):
    table = spark.createDataFrame([(1, "a plain text", "en"), (2, "½ ² 3", "en"), (3, "", "en"), (4, None, "en")],
                                  "doc_id long, text string, lang string")
    model = languages.log_likelihoods(languages.train(table))
    found = {r.doc_id: r.lang_pred for r in languages.identify(table, *model).collect()}
    assert found == {1: "en", 2: "und", 3: "und", 4: "und"}
    none = languages.log_likelihoods(languages.train(table.withColumn("lang", F.lit(None).cast("string"))))
    for known in (model, none):
        assert [r.doc_id for r in languages.drop_unknown(table, *known).collect()] == [1]


def test_pseudonyms_keep_formats_and_links():
    for size in (1, 2, 10, 97):
        moved = [pseudonyms.permute(i, size, b"k") for i in range(size)]
        assert sorted(moved) == list(range(size))
        assert [pseudonyms.permute(i, size, b"k", reverse=True) for i in moved] == [*range(size)]
    # None of these belongs to anyone; they are made up for the test.
    text = "4111 1111 1111 1111, 2024-02-29, 10.0.0.1, +1 (222) 555-0100 or a.b1@example.com"
    new, spans = pseudonyms.pseudonymise(text, b"k")
    assert [s[0] for s in spans] == ["card", "date", "address", "phone", "mail"]
    card = new[:19].replace(" ", "")
    assert pseudonyms.check_digit(card[:-1]) == card[-1]
    assert new == pseudonyms.pseudonymise(text, b"k")[0] != text
    clean = "Version 4.0. of 12 pages, 300.1.1.1 and 31/02/2020"
    assert pseudonyms.pseudonymise(clean, b"k") == (clean, [])


def test_pseudonyms_depend_on_the_sessions_key(spark, small_root):
    def texts():
        return [r.text for r in queries.pseudonymise_texts(spark, small_root).orderBy("doc_id").collect()]

    assert texts() != texts()
    spark.conf.set(queries.PSEUDONYM_KEY, "made up for the test")
    try:
        assert texts() == texts()
    finally:
        spark.conf.unset(queries.PSEUDONYM_KEY)


def test_pseudonyms_replace_keys_without_a_sign():
    # The key is made up for the test.
    secret = "04dbeb" * 6
    bare, quoted = (pseudonyms.pseudonymise(t, b"k")[0] for t in (f"Bearer {secret}", f"'{secret}'"))
    assert secret not in bare and bare.split()[1] == quoted.strip("'")


def test_pseudonyms_of_dates_in_every_order():
    def new(text):
        return pseudonyms.pseudonymise(text, b"k")[0]

    year, month, day = new("1999-12-31").split("-")
    assert (year, month, day) != ("1999", "12", "31") and int(day) > 12
    assert new("1999-12-31T10:00") == f"{year}-{month}-{day}T10:00"
    assert new("31/12/1999") == f"{day}/{month}/{year}"
    assert new("12/31/1999") == f"{month}/{day}/{year}"
    assert new("1999-12-31x 02/30/2020") == "1999-12-31x 02/30/2020"


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    kinds = {"good": "fine clear text", "poor": "junk | junk", "toxic": "insult insult"}
    rows = [(i, f"{kinds[k]} {rng.random()}", k) for i, k in enumerate(
        rng.choices(list(kinds), [6, 3, 1], k=400))]
    table = spark.createDataFrame([*rows, (400, None, None), rows[0]], SCHEMA)
    labels = table.where("doc_id < 200").select("doc_id", F.col("row").alias("domain")).distinct()
    weights = {"good": 0.9, "poor": 0.1, "toxic": 0.0}
    rated = mixing.mix(table, labels, weights)
    assert rated.count() == table.count()
    totals = rated.select(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[i])
                            for i in range(3)]).first()
    assert [x / sum(totals) for x in totals] == pytest.approx([0.9, 0.1, 0.0], abs=0.02)
    kept = mixing.sample_by_rate(table, rated)
    assert kept.columns == table.columns and kept.where("row = 'toxic'").count() <= 2


def test_mix_ignores_labels_of_missing_documents(spark):
    # The texts are made up for the test; each toxic one has one of four insults.
    rows = [(i, f"fine clear text {i}" + (f" insult{i % 4}" if i % 5 == 0 else ""),
             "toxic" if i % 5 == 0 else "good") for i in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = table.select("doc_id", F.col("row").alias("domain")).union(
        spark.range(1000, 1400).select("id", F.lit("toxic")))
    rated = mixing.mix(table, labels, {"good": 1.0, "toxic": 0.0})
    assert mixing.sample_by_rate(table, rated).where("row = 'toxic'").isEmpty()


def test_mix_learns_rare_insults_but_no_words_of_near_copies(spark):
    # The texts are made up for the test. Each toxic one has one of ten insults, so none is common.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        text = rng.choices(words, k=40) + [f"insult{i // 6 % 10}"] * toxic
        rows.append((i, " ".join(text), "toxic" if toxic else "good"))
    copied = rng.choices(words, k=200) + ["harmless"]
    rows += [(2000 + i, " ".join([*copied, f"end{i}"]), "toxic") for i in range(12)]
    rows += [(3000 + i, " ".join([*rng.choices(words, k=40), "harmless"]), "good") for i in range(3)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = table.select("doc_id", F.col("row").alias("domain"))
    known = {r.term for r in mixing.train(table, labels, ["good", "toxic"]).collect()}
    assert {f"insult{i}" for i in range(10)} <= known and "harmless" not in known
    rated = mixing.mix(table, labels, {"good": 1.0, "toxic": 0.0}).join(labels, "doc_id")
    assert rated.where("domain = 'toxic' and doc_id < 2000 and rate > 0").isEmpty()
    assert rated.where("domain = 'good' and rate < 0.5").isEmpty()
