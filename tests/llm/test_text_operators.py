"""Text operators against plain Python versions, exact round trips and held-out labels."""

import hashlib
import os
import random
import time

import numpy as np
import pytest
import tiktoken

from jevons.llm import byte_bpe, chat_format, main_text, merkle, packing, quality, secret_scan, set_join, url_filter
from jevons.llm.jobs import RANKS, TOKENIZER, tokenizer_file
from pyspark.sql import functions as F

DOCS = "doc_id BIGINT, text STRING, spans INT, id STRING, size DOUBLE"  # the last three clash with internal names
ODD_TEXTS = [None, "", " ", "\n\n", "a", "naïve  \n 'tis\t日本語 🙂", "x" * 5000, "word " * 3000, "a\u0000b \u0085c", "same", "same"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def encoding():
    ranks = byte_bpe.read_ranks(tokenizer_file(RANKS))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_rank_merges_and_decode_to_the_text(spark, encoding):
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choice("abthein.,'\n 1é ß🙂_-") for _ in range(rng.randint(1, 90))) for _ in range(2000)]
    for r in byte_bpe.encoding_digests(documents(spark, texts), tokenizer_file(RANKS)).collect():
        text = texts[r["doc_id"]] or ""
        ids = encoding.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_tokens_leave_before_a_long_match_ends(encoding):
    machine = byte_bpe.MergeTransducer(byte_bpe.read_ranks(tokenizer_file(RANKS)))
    rng = random.Random(8)
    for word in ("=" * 9000, "".join(rng.choices("aeinrst", k=9000)), "ab" * 4500):
        blocks, read, put_out = [word[i:i + 100].encode() for i in range(0, 9000, 100)], 0, []
        for ids in machine.stream(blocks):
            read = min(read + 100, 9000)
            put_out += ids
            assert read - sum(len(encoding.decode_single_token_bytes(i)) for i in put_out) <= 400
        assert put_out == encoding.encode_ordinary(word) == machine.encode(word.encode())


def test_streaming_decoder_waits_for_whole_characters():
    tokens = [bytes([b]) for b in range(256)]
    parts = list(byte_bpe.decode_stream("é🙂".encode(), tokens, block=1))
    assert "".join(parts) == "é🙂" and "�" not in parts


def test_packing_keeps_every_token_in_gapless_sequences(spark, encoding):
    texts = ODD_TEXTS + [" ".join(["token"] * n) for n in range(1, 120)]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file(TOKENIZER), 64, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [x for r in pieces for x in r["ids"]] == [*encoding.encode_ordinary(text or ""), 0]
        assert all(r["length"] == 64 for r in pieces[1:])
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 64
    assert len(by_sequence) <= 1.05 * sum(r["length"] for r in rows) / 64 + 1


def test_secret_spans_and_masking(spark):
    key = "AKIA" + "Q7" * 8  # made up for the test, like the other credentials here
    noise = "xK9vQ2mZ7pL4wR8tB3nY6cJ1"
    texts = [None, "", f'my Password = "hunter2hunter2", {key}', "token: short", "id " + "0123456789abcdef" * 2, f"see {noise} now",
             "an ordinary sentence about nothing, 1234567890123456789012"]
    docs = documents(spark, texts).withColumn("n_chars", F.length("text"))
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]]
             for r in secret_scan.scan_secrets(docs, tokenizer_file(RANKS)).collect()}
    assert found[0] == found[1] == found[3] == found[6] == []
    assert [k for k, _, _ in found[2]] == ["assign", "access"]
    assert found[4] == [("hex", 3, 35)] and found[5] == [("random", 4, 4 + len(noise))]
    masked = {r["doc_id"]: r for r in secret_scan.mask_secrets(docs, tokenizer_file(RANKS)).collect()}
    assert masked[5]["text"] == "see [secret] now" and masked[5]["n_chars"] == 16
    assert masked[0]["text"] is None and "hunter2" not in masked[2]["text"] and masked[6]["text"] == texts[6]


def test_random_strings_are_found_without_digits_and_beside_identifiers(encoding):
    letters, secret = "xKqvQzmZwpLjwRktBgnYfcJh", "wJ8rXq2UtnFk3MDz7bPxRf9iCYzK5qLm1vTg6sHe"  # made up for the test
    key, uuid = "AKIA" + "Q7" * 8, "123e4567-e89b-42d3-a456-426614174000"
    spans = lambda text: [(text[a:b], kind) for a, b, kind in secret_scan.find_spans(text, encoding, 2.0)]
    assert spans(f"see {letters} now") == [(letters, "random")]
    assert spans(f"{key}/{secret}") == [(key, "access"), ("/" + secret, "random")]
    assert spans(f"{uuid}_{secret}") == [(f"{uuid}_{secret}", "random")]
    assert spans(f"{uuid} 1234567890-1234567890123 internationalisation_of_everything") == []


def plain_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        width_here = min(width, len(words))
        sets.append({tuple(words[i:i + width]) for i in range(len(words) - width_here + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_sets_are_grouped_as_by_comparing_all_pairs(spark, width, percent):
    rng = random.Random(width)
    texts = [*ODD_TEXTS, "two words", "Two  WORDS"]
    for _ in range(12):
        source = [f"w{rng.randint(0, 3000)}" for _ in range(rng.randint(20, 120))]
        for _ in range(8):
            copy = list(source)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 3000)}"
            texts.append(" ".join(copy))
    got = {tuple(r) for r in set_join.link_similar(documents(spark, texts), width, percent).collect()}
    assert got == plain_groups(texts, width, percent)


def test_near_copies_around_the_threshold_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(set_join, "TILE_SETS", 16)
    rng = random.Random(3)
    source, texts = [f"w{i}" for i in range(100)], []
    for _ in range(90):
        copy = list(source)
        for _ in range(rng.randint(0, 7)):
            copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 40)}"
        texts.append(" ".join(copy))
    got = {tuple(r) for r in set_join.link_similar(documents(spark, texts), 4, 85).collect()}
    assert got == plain_groups(texts, 4, 85)
    assert len({group for _, _, group in got}) > 5


def test_texts_that_share_only_a_phrase_are_not_moved_to_be_compared(spark, monkeypatch):
    compared, saved = [], set_join.saved

    def watched(df, name):
        table = saved(df, name)
        if name == "compared":
            compared.extend((r["shared"], r["total"]) for r in table.collect())
        return table

    monkeypatch.setattr(set_join, "saved", watched)
    rng = random.Random(5)
    texts = [" ".join(["one rare phrase here", *(f"w{rng.randint(0, 9999)}" for _ in range(60))]) for _ in range(30)]
    texts.append(texts[0] + " end")
    got = {tuple(r) for r in set_join.link_similar(documents(spark, texts), 4, 85).collect()}
    assert got == plain_groups(texts, 4, 85)
    assert compared == [(61, 62)]


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(6)
    for size in (1, 40, 300, 3000):
        base = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for changed in (0, 1, size // 10, size):
            other = np.concatenate([base[changed:], rng.integers(0, 1 << 63, 2 * changed, dtype=np.uint64)])
            x, y = set_join._folded([set_join.sketch(base), set_join.sketch(other)])
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(base, other))


def test_chat_text_reads_back_to_its_source(spark):
    marks = ["[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>", "[ROLE]", "[\\INST]", "<\\\\/s>", "\n", " ", "ok", "\\"]
    rng = random.Random(2)  # invented turns made of the template's own marks
    rows = [(c, t, rng.choice(["user", "assistant", "system", "tool\n[/ROLE]", None]),
             rng.choice([None, "".join(rng.choices(marks, k=rng.randint(0, 6)))])) for c in range(60) for t in range(rng.randint(1, 5))]
    turns = spark.createDataFrame(rows, "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    got = {r["conv_id"]: r for r in chat_format.read_back(chat_format.format_turns(turns)).collect()}
    for c in range(60):
        mine = [(role or "", text or "") for conv, _, role, text in rows if conv == c]
        answers = "".join(text for role, text in mine if role == "assistant")
        assert got[c]["n_turns"] == len(mine)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (len(answers), hashlib.sha256(answers.encode()).hexdigest())


def test_fingerprints_locate_edits(spark):
    text = "\n".join(f"paragraph {i} with a few more words in it" for i in range(9))
    rows = [(text, text), (text, text.replace("paragraph 4", "section 4")), (text, "something else entirely"), (None, ""), ("", "a")]
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = spark.createDataFrame(rows, "a STRING, b STRING").select(
        merkle.likeness(a, b).alias("like"), merkle.edited_paragraphs(a, b).alias("edited"), (a == b).alias("same")).collect()
    assert got[0]["like"] == 1 and got[0]["edited"] == [] and got[0]["same"]
    assert 0.5 < got[1]["like"] < 1 and got[1]["edited"] == [4]
    assert got[2]["like"] == 0 and got[3]["same"] and not got[4]["same"]


def test_likeness_survives_a_shift(spark):
    words = [f"{w}{i}" for i, w in enumerate(["data", "of", "weather,", "stations", "and"] * 100)]
    text, changed = " ".join(words), " ".join(words[:250] + ["new"] + words[250:])
    rows = [(text, "x" + text), (text, changed), (text, text[:-1]), (text, " ".join(reversed(words)))]
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    got = spark.createDataFrame(rows, "a STRING, b STRING").select(merkle.likeness(a, b).alias("like"), (a == b).alias("same")).collect()
    assert all(0.95 < r["like"] < 1 for r in got[:3]) and got[3]["like"] < 0.1 and not any(r["same"] for r in got)


def test_fingerprints_differ_exactly_where_texts_do(spark):
    texts = ODD_TEXTS + ["\n", "\n\n\n", "a\n", "a\n\n", "a ", "S", "P", "L0000002a"]
    prints = {}
    for r in documents(spark, texts).select("doc_id", merkle.fingerprint(F.col("text")).alias("print")).collect():
        prints.setdefault(r["print"], set()).add(texts[r["doc_id"]] or "")
    assert all(len(same) == 1 for same in prints.values()) and len(prints) == len({t or "" for t in texts})
    empty = spark.createDataFrame([], DOCS)
    assert empty.select(merkle.fingerprint(F.col("text"))).count() == 0


def test_quality_scores_hold_on_held_out_documents(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scores = quality.score_quality(read("documents"), read("labels"), ~held_out)
    rows = scores.join(read("labels"), "doc_id").where(held_out).select("score", "quality").collect()
    assert sum((r["score"] >= quality.KEEP_AT) == (r["quality"] == 1) for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels_and_with_odd_texts(spark):
    labels = spark.createDataFrame([], "doc_id BIGINT, quality INT")
    assert {r["score"] for r in quality.score_quality(documents(spark, ODD_TEXTS), labels).collect()} == {0.5}


def test_page_text_leaves_out_everything_around_the_article(spark):
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/x>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><article><h1>Title &amp; more</h1><p>Short.<p>A  longer\n<b>bold</b> part, "
            "with &eacute;nough words to be taken for running text by its length.</p><form>Mail <input></form>"
            "<div class=comments><p>First!</p></div></article><aside>Side</aside><footer>&copy; x</footer></body></html>")
    plain = "<div><p>It is the end of a long sentence that has all of the little words in it, as they are.</p><p>Yes.</p></div>"
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", plain), (5, "u", "<p>a &lt b</p><!-- open")]
    got = {r["page_id"]: r for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert got[1]["text"] == ("Title & more Short. A longer bold part, with énough words to be taken for running text by its length.")
    assert got[2]["text"] == got[3]["text"] == "" and got[4]["text"].endswith("they are. Yes.") and got[5]["text"] == "a < b"


LONG = "This is the text of the story, and it is long enough to be told from the menus that are around it."


def test_article_in_plain_elements_beside_comments_in_article_elements():
    page = f"<div class=story><h1>Title</h1><p>{LONG}</p></div><div id='comments'><article><p>First! {LONG}</p></article></div>"
    assert main_text.main_text(page + f"<aside><article>{LONG}</article></aside>") == f"Title {LONG}"


@pytest.mark.parametrize(("page", "text"), [
    (f"<div class='layout has-sidebar'><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='widget'><article><p>{LONG}</p></article></div><p>Imprint</p>", LONG),
    (f"<div class='sidebar'><main><p>{LONG}</p></main></div><p>{LONG}</p>", LONG),
    (f"<article><p>{LONG}</p><section id='related-work'><p>{LONG}</p></section><p class='share-price'>It fell.</p></article>",
     f"{LONG} {LONG} It fell."),
    (f"<article><h1><a href=/1>Linked headline</a></h1><p><a href=/a>Author</a></p><p>{LONG}</p></article>", f"Linked headline {LONG}"),
    (f"<p>{'Это длинный рассказ о погоде. ' * 4}</p><p>{LONG}</p>", f"{'Это длинный рассказ о погоде. ' * 4}{LONG}"),
    (f"<p>{'今天的天气很好，我们去公园散步。' * 6}</p>", "今天的天气很好，我们去公园散步。" * 6),
    (f"<article><p title=it's>{LONG}</p><p class=\"a\"\">{LONG}</p><p title='a > b'>{LONG}</p></article>", f"{LONG} {LONG} {LONG}"),
    (f"<article><p>{LONG}</p><p title=\"open>{LONG}</p></article>", f"{LONG} {LONG}"),
    (f"<article><p><a href=/x>{LONG}</a></p><ul><li><a href=/y>{LONG}</a></li></ul><p>{LONG}</p></article>", f"{LONG} {LONG}"),
    (f"<p>{LONG}</p><!-- never closed <p>{LONG}</p> and more", LONG),
    (f"<p>{'Pogoda jest dzisiaj bardzo dobra. ' * 4}</p>", ("Pogoda jest dzisiaj bardzo dobra. " * 4).strip()),
])
def test_article_text_is_kept_whatever_its_surroundings_and_language(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("piece", ["<p ", "<p a=\">\" ", "<p a='", "<!", "<a href=", "<p a=\"b>"])
def test_untidy_pages_take_time_in_proportion(piece):
    start = time.process_time()
    main_text.main_text(f"<p>{LONG}</p>" + piece * 60_000)
    assert time.process_time() - start < 5


def test_urls_follow_the_longest_rule_then_reputation(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "a.org", "/x/")]
    urls = ["http://A.org/x/1?q", "https://b.a.org/y", "http://xa.org/x/1", "no address", None, "http://good.com/1#f", "http://bad.com"]
    pages = [(i, u) for i, u in enumerate(urls)] + [(100 + i, f"http://{'good' if i % 2 else 'bad'}.com/{i}") for i in range(80)]
    marks = [(100 + i, i % 2) for i in range(80)] + [(100, None)]
    got = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING"), spark.createDataFrame(marks, "page_id BIGINT, good INT"), rules).collect()}
    assert len(got) == len(pages)
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(3)] == [("a.org/x/", "block"), ("org/", "allow"), ("org/", "allow")]
    assert (got[4]["host"], got[4]["path"], got[0]["host"]) == ("", "", "a.org")
    assert (got[5]["verdict"], got[6]["verdict"], got[6]["path"]) == ("allow", "block", "")


def plain_reputation(hosts, parents):
    """(mean, weight) by host from {host: (pages, good)}; ``parents`` gives a host's domain and suffix."""
    total = [sum(v[i] for v in hosts.values()) for i in (0, 1)]
    above, levels = {"": (*total, 0.5, 2.0)}, [lambda h: "", lambda h: parents[h][1], lambda h: parents[h][0], lambda h: h]
    for up, own in zip(levels, levels[1:], strict=False):
        groups = {}
        for host, (pages, good) in hosts.items():
            n, g, _ = groups.get(own(host), (0, 0, None))
            groups[own(host)] = (n + pages, g + good, up(host))
        found = {}
        for name, (n, g, parent) in groups.items():
            pages, good, prior, pull = above[parent]
            found[name] = (n, g, (good - g + pull * prior) / (pages - n + pull))
        spread = sum(n * (g / n - p) ** 2 - p * (1 - p) for n, g, p in found.values())
        room = sum(p * (1 - p) * (n - 1) for n, g, p in found.values())
        pull = min(max(room / spread - 1, 1.0), 1000.0) if room and spread > 0 else 1000.0
        above = {name: (*v, pull) for name, v in found.items()}
    return {h: ((g + pull * p) / (n + pull), n + pull) for h, (n, g, p, pull) in above.items()}


def test_reputation_blocks_bad_hosts_and_shrinks_small_ones(spark):
    rng = random.Random(3)
    parents = {f"h{h}.d{d}.{s}": (f"d{d}.{s}", s) for s in ("com", "co.uk", "net") for d in range(5) for h in range(4)}
    hosts = {}
    for host, (domain, _) in parents.items():
        pages = rng.choice([1, 2, 30, 60])
        hosts[host] = (pages, sum(rng.random() < (0.15 if domain.startswith("d0") else 0.9) for _ in range(pages)))
    marks = [(host, int(i < good)) for host, (pages, good) in hosts.items() for i in range(pages)]
    got = url_filter.host_reputation(spark.createDataFrame(marks, "host STRING, good INT"))[0].collect()
    expected = plain_reputation(hosts, parents)
    assert {r["host"]: (r["mean"], r["weight"]) for r in got} == {h: pytest.approx(v) for h, v in expected.items()}
    pages = [(i, f"https://{host}/p", "own") for i, (host, _) in enumerate(marks)] + [(-1, "https://new.d0.com/", "own"), (-2, "https://new.d1.com/", "own")]
    verdicts = {r["host"]: r["verdict"] for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING, host STRING"),
        spark.createDataFrame([(i, good) for i, (_, good) in enumerate(marks)], "page_id BIGINT, good INT"), []).collect()}
    assert all(verdicts[h] == ("block" if h.split(".")[1] == "d0" else "allow") for h, (n, _) in hosts.items() if n >= 30)
    assert (verdicts["new.d0.com"], verdicts["new.d1.com"]) == ("block", "allow")


def test_addresses_without_labels_or_rows(spark):
    none = spark.createDataFrame([], "page_id BIGINT, good INT")
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id BIGINT, url STRING")
    assert url_filter.judge_urls(pages, none, []).count() == 1 and url_filter.judge_urls(pages.limit(0), none, []).count() == 0
