"""Each operation on small tables made up for these tests, against a plain version of itself."""

import base64
import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgecast.llm import blocks, byte_pairs, decontamination, exact_dedup, language_model, main_text, near_copies, quality, repeats, sharding, token_files
from edgecast.llm.components import connected_components
from edgecast.llm.storage import shared_folder

DOCS = "doc_id long, text string, source string, lang string, shard string, overlap int"


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def odd_texts():
    """Ordinary, empty, null, repeated and very long texts, with marks, capitals and other scripts."""
    rng = random.Random(5)
    words = ["Alpha", "beta,", "don't", "ÇA", "naïve", "日本", "42", "x<|endoftext|>y", "é", " wide", "end."]
    passage = " ".join(f"shared{i}" for i in range(30))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(30)]
    texts += [None, "", "  \n\t ", " a", f"before {passage} after", f"{passage}\n{passage}", " ".join(rng.choices(words, k=20_000))]
    return texts + texts[:6]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None if i % 9 == 0 else "hot" if i % 3 else f"s{i % 4}", "en", "clash", 7) for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture
def small_blocks(monkeypatch):
    """Blocks of a few texts, so that small tables have several."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(byte_pairs, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    folder = shared_folder(spark, "test")
    token_files.write_token_files(docs, folder, path, end_id=2)
    rows = token_files.read_token_files(spark, folder).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, odd_texts(), strict=True):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(want), want)
        start += len(want)


def test_words_used_lately_are_not_encoded_again():
    from tokenizers import Tokenizer

    class Counting:
        def __init__(self):
            self.asked, self.tokenizer = [], Tokenizer.from_file(vocabulary("word_bpe_49k.json"))

        def encode(self, word, add_special_tokens):
            self.asked.append(word)
            return self.tokenizer.encode(word, add_special_tokens=add_special_tokens)

    counting = Counting()
    codes = token_files.WordCodes(counting, "H", most=8)
    for i in range(20):
        for word in (b"often", f"once{i}".encode()):
            want = counting.tokenizer.encode(word.decode(), add_special_tokens=False).ids
            assert np.frombuffer(codes[word], "<u2").tolist() == want
        assert len(codes) + len(codes.older) <= 8
    assert counting.asked.count("often") == 1


def test_byte_pairs_equal_the_library_and_decode(spark, docs, small_blocks):
    import tiktoken

    path = vocabulary(byte_pairs.RANK_FILE)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_pairs.decode_corpus(byte_pairs.encode_corpus(docs, path), path).orderBy("id").collect()
    for row, text in zip(rows, odd_texts(), strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(text or "")
        assert row["data"].decode() == (text or "")
    assert byte_pairs.encode_corpus(docs, path, decode=True).orderBy("id").collect() == rows


def test_shards_match_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_SLICE", 50)
    rows = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 3 > 0, "hot").when(F.col("id") % 2 == 0, "rare").alias("source"))
    placed = sharding.interleave_shards(rows, 10).collect()
    slots = defaultdict(list)
    for row in placed:
        slots[row["shard"]].append(row["slot"])
    assert sorted(len(s) for s in slots.values()) == [100] * 7 + [101] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    shares = Counter((row["source"], row["shard"]) for row in placed)
    for source in ("hot", "rare", None):
        counts = [shares[source, shard] for shard in range(10)]
        assert max(counts) - min(counts) <= 2


def test_benchmark_windows(spark, docs):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(1, f"X {item.upper()}! tail", 1), (1, "another text", 2), (2, "w0 w1 w2", 3), (3, "say: Short-ITEM", 4), (None, None, 5)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, overlap int")
    benchmark = spark.createDataFrame([(10, item), (9, item), (11, "short item"), (12, None), (13, "...")], "item_id long, text string")
    got = decontamination.mark_benchmark_text(texts, benchmark).select("text", "overlap.*").collect()
    found = {r["text"]: (r["n_words"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]], r["contaminated"]) for r in got}
    assert found == {
        rows[0][1]: (17, 15, ["10", "9"], [(2, 16)], True),
        "another text": (2, 0, [], [], False),
        "w0 w1 w2": (3, 0, [], [], False),
        "say: Short-ITEM": (3, 2, ["11"], [(2, 3)], True),
        None: (0, 0, [], [], False),
    }
    clean = decontamination.without_benchmark_text(docs, benchmark.limit(0))
    assert clean.columns == docs.columns and clean.count() == docs.count()


def test_one_copy_of_each_text_stays(spark, docs):
    repeated = docs.unionByName(docs.where("doc_id = 3"))
    found = exact_dedup.find_copies(repeated).collect()
    texts = {i: text or "" for i, text in enumerate(odd_texts())}
    groups = defaultdict(list)
    for row in repeated.collect():
        groups[texts[row["doc_id"]]].append(row["doc_id"])
    assert len(found) == len(texts) + 1
    for row in found:
        group = groups[texts[row["id"]]]
        assert (row["keep_id"], row["copies"]) == (max(group), len(group))
    assert Counter(texts[r["id"]] for r in found if r["kept"]) == Counter(set(texts.values()))
    kept = exact_dedup.without_copies(repeated)
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))


def test_state_goes_on_with_later_documents(spark):
    store = shared_folder(spark, "test")
    first = spark.createDataFrame([(5, "same"), (1, "other")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "same")], "doc_id long, text string")
    exact_dedup.find_copies(first, store=store)
    row = exact_dedup.find_copies(later, store=store).first()
    assert (row["keep_id"], row["copies"], row["kept"]) == (9, 2, True)


@pytest.mark.parametrize("later_id", [1, 9])
def test_later_documents_are_compared_with_earlier_texts(spark, monkeypatch, tmp_path, later_id):
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.substring(text, 1, 1))  # a digest that texts easily share
    store, layout = shared_folder(spark, "test"), "doc_id long, text string"
    spark.createDataFrame([(5, "apple"), (6, "bread")], layout).write.parquet(f"{tmp_path}/a [1] b%20c")
    exact_dedup.find_copies(spark.read.parquet(f"{tmp_path}/a \\[1\\] b%20c"), store=store).collect()
    same = exact_dedup.find_copies(spark.createDataFrame([(later_id, "bread")], layout), store=store).first()
    assert (same["copies"], same["kept"]) == (2, later_id == 9)
    with pytest.raises(Exception, match="two texts share a digest"):
        exact_dedup.find_copies(spark.createDataFrame([(later_id, "avocado")], layout), store=store).collect()


def test_near_links_connect_what_is_near(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 16)
    rng = random.Random(3)
    values = [0, 2**63, 2**64 - 1]
    for _ in range(12):
        centre = rng.getrandbits(64)
        values += [centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(12)]
    values += [(0x1555 | rng.getrandbits(51) << 13) for _ in range(60)]  # one crowded band
    values = sorted({v - 2**64 if v >= 2**63 else v for v in values})
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = {r["fingerprint"]: r["root"] for r in near_copies.group_near_copies(rows).collect()}
    group = {v: v for v in values}
    for _ in values:
        before = dict(group)
        for a in values:
            group[a] = min(group[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 4)
        if before == group:
            break
    assert got == group


def test_near_copies_of_odd_texts(docs):
    kept = near_copies.without_near_copies(docs)
    ids = {r["doc_id"] for r in kept.collect()}
    assert kept.columns == docs.columns
    assert 30 in ids and not ids & {31, 32}  # null, empty and blank texts are one group
    assert near_copies.simhash(b"") == 0 and near_copies.simhash(b"One  TWO") == near_copies.simhash(b"one two")


def test_components_of_a_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).where("a <> 20")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_repeats_equal_a_plain_search(spark, docs, small_blocks):
    seen, want = set(), {}
    for i, text in enumerate(odd_texts()):
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    got = {r["id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.parse_repeats(docs).collect()}
    assert got == want and want[35][1] == 60


def test_language_model_equals_plain_counts(spark, docs, small_blocks):
    model = language_model.train(docs, shared_folder(spark, "test"))
    rows = {r["doc_id"]: r for r in language_model.score(docs, model).collect()}
    tokens = [[*(text or "").encode().lower().split(), None] for text in odd_texts()]
    words, pairs = Counter(), Counter()
    for text in tokens:
        words.update(text)
        pairs.update(zip([None, *text], text))
    after = Counter(word for _, word in pairs)

    def taken(counts):
        n = [sum(c == k for c in counts) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0), k) for k in (1, 2, 3))] if min(n) else [0, 0.5, 0.5, 0.5]

    of_pairs, of_words = taken(pairs.values()), taken(after.values())
    spare = sum(of_words[min(c, 3)] for c in after.values()) / len(pairs)
    left = Counter()
    for (before, _), count in pairs.items():
        left[before] += of_pairs[min(count, 3)]
    for i, text in enumerate(tokens):
        total = 0.0
        for before, word in zip([None, *text], text):
            single = (after[word] - of_words[min(after[word], 3)]) / len(pairs) + spare / (len(words) + 1)
            count = pairs[before, word]
            total += math.log10((count - of_pairs[min(count, 3)] + left[before] * single) / words[before])
        assert rows[i]["n_tokens"] == len(text) and rows[i]["score"] == pytest.approx(total, rel=1e-6)


def test_main_text(spark):
    marked = "<nav>Menu</nav><article><header><h1>T &amp; U</h1></header><p>One\n two<br>three<p>a < b<aside>ad</aside><div class='post-comments'><p>me</div></article><footer>f"
    template = "<div>Site of things</div><p>Call us</p><p>{}</p><p>Terms</p>"
    rows = [(1, "http://a.org/x/1", marked)]
    rows += [(i, f"http://b.org/n/{i}", template.format(f"Story {i}</p><p>More {i}")) for i in range(2, 6)]
    rows += [(6, None, None), (7, "http://c.org/", "<p>alone</p><script>var x = '</p>'</script>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: "T & U\n\nOne two three\n\na < b", 6: "", 7: "alone"} | {i: f"Story {i}\n\nMore {i}" for i in range(2, 6)}
    assert main_text.shared_lines([1, 2, 3, 2, 4], [2, 3, 9, 4]) == {1, 2, 4}


@pytest.mark.parametrize(
    "page, lines",
    [
        ('<main class="has-sidebar"><p>Text</main>', ["Text"]),
        ('<div class="no-banner"><article class="post share">Text</article></div>', ["Text"]),
        ('<form class="banner"><article>Text</article><div class="comments"><article>me</article></div></form>', ["Text"]),
        ('<article><h2 id="related-work">Title</h2><section id="search-methods">Text</section></article>', ["Title", "Text"]),
        ('<article><h2 id="search">Title</h2><a data-id="ad" href="?id=ad">Text</a></article>', ["Title", "Text"]),
        ('<article>Text<div class="page__share">x</div><div id="ad-1">x</div><p class="wide promo">x</p></article>', ["Text"]),
    ],
)
def test_only_whole_labels_mark_an_aside(page, lines):
    assert main_text.read_lines(page) == (lines, True)


@pytest.mark.parametrize(
    "page, lines",
    [
        ('<p class="promo">Buy<p>Two<p>Three', ["Two", "Three"]),
        ('<p class="promo">Buy <b>now<hr>Two<div>Three</div>', ["Two", "Three"]),
        ('<div><p class="promo">Buy</div>Two', ["Two"]),
        ('<ul><li class="ad">Buy<ul><li>now</ul><li>Two</ul>Three', ["Two", "Three"]),
        ('<ul><li>One<li class="ad"><p>Buy</ul>Two', ["One", "Two"]),
        ('<dl><dt class="ad">Buy<dd>Two<dd class="ad">Buy<dt>Three</dl>', ["Two", "Three"]),
        ('<table><tr><td class="menu">Home<td>Two<tr class="ad"><td>Buy<tr><td>Three</table>', ["Two", "Three"]),
        ('<div>One <span class="ad">Buy</div>Two', ["One", "Two"]),
    ],
)
def test_asides_without_an_end_tag_end(page, lines):
    assert main_text.read_lines(page) == (lines, False)


def test_short_articles_in_a_long_template(spark):
    template = "".join(f"<p>Menu {i}</p>" for i in range(41))
    stories = {i: [f"Story {i} line {k}" for k in range(9)] for i in range(8)}
    stories[20] = [*stories[2][:8], "Printed today"]  # the same article at another address
    rows = [(i, f"http://a.org/{i}", template + "".join(f"<p>{line}</p>" for line in story)) for i, story in stories.items()]
    rows += [(30 + i, f"http://b.org/{i}", "<p>Only</p><p>article</p>") for i in range(4)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract_main_text(pages).collect()}
    assert got == {i: "\n\n".join(story) for i, story in stories.items()} | {30 + i: "Only\n\narticle" for i in range(4)}


def test_quality_on_held_out_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randint(0, 40)}" for _ in range(rng.randint(3, 80))]
        kind = i % 6
        text = " ".join(f"{w}%%%" for w in words) if kind == 0 else " ".join([*words, "vilifyword"]) if kind == 1 else " ".join(words)
        rows.append((i, text, "s", "en", int(kind != 0), int(kind == 1)))
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, quality int, toxic int")
    texts, labels = table.drop("quality", "toxic"), table.select("doc_id", "quality", "toxic")
    judged = {r["id"]: r["rejected"] for r in quality.judge_documents(texts, quality.fit(texts, labels.where("doc_id < 400"))).collect()}
    assert all(judged[i] == (i % 6 < 2) for i in range(600))
    assert quality.without_rejected(texts, labels.limit(0)).count() == 600


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    model = language_model.train(none, shared_folder(spark, "test"))
    assert language_model.score(docs.limit(2), model).count() == 2
    assert repeats.parse_repeats(none).count() == 0
    assert sharding.interleave_shards(none, 4).count() == 0
    assert exact_dedup.find_copies(none).count() == 0
    assert near_copies.without_near_copies(none).count() == 0
    benchmark = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert decontamination.without_benchmark_text(none, benchmark).count() == 0
    assert decontamination.without_benchmark_text(docs, benchmark.where("item_id is null")).count() == docs.count()
    assert quality.without_rejected(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
    assert byte_pairs.encode_corpus(none, vocabulary(byte_pairs.RANK_FILE)).count() == 0
    folder = shared_folder(spark, "test")
    token_files.write_token_files(none, folder, vocabulary("word_bpe_49k.json"), 2)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_columns_of_any_name_pass_through(spark, docs):
    names = ["_at", "_key", "_metadata", "_text", "_words", "_found", "at", "doc", "id", "overlap", "quality", "toxic", "fingerprint"]
    rows = docs.select("doc_id", "text", "source", "lang", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    labels = spark.createDataFrame([(i, 1, 0) for i in range(5)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([("a", "words that no document of this test holds")], "item_id string, text string")
    results = [
        exact_dedup.without_copies(rows),
        near_copies.without_near_copies(rows),
        quality.without_rejected(rows, labels),
        decontamination.without_benchmark_text(rows, benchmark),
        language_model.score(rows, language_model.train(rows, shared_folder(spark, "test"))),
    ]
    for result in results:
        found = result.select("doc_id", *names).collect()
        assert found
        assert all(row[name] == f"{name} {row['doc_id']}" for row in found for name in names)


def test_blocks_send_no_empty_messages(spark):
    values = np.sort(np.random.default_rng(3).integers(0, 2**64, 500, np.uint64))
    for buckets in (1, 7, 1_000_000):
        bucket_of = blocks.split_by_bucket(values, buckets)
        sent = blocks.shares(bucket_of)
        assert len(sent) == len(np.unique(bucket_of)) <= len(values)
        assert np.concatenate([values[part] for _, part in sent]).tolist() == values.tolist()
        assert all((bucket_of[part] == bucket).all() for bucket, part in sent)
    assert blocks.shares(values[:0]) == []


def test_blocks_without_any_words(spark):
    rows = spark.createDataFrame([(1, ""), (2, None), (3, " ")], "doc_id long, text string")
    assert [(r["n_words"], r["kept"]) for r in repeats.parse_repeats(rows).collect()] == [(0, "")] * 3
    encoded = byte_pairs.encode_corpus(rows.where("doc_id < 3"), vocabulary(byte_pairs.RANK_FILE)).collect()
    assert [(r["n_tokens"], bytes(r["ids"])) for r in encoded] == [(0, b"")] * 2
