"""The corpus operators on small invented tables with odd rows, against plain Python."""

import hashlib
import math
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revcast.llm import huffman, simhash
from revcast.llm.components import connect
from revcast.llm.decontaminate import decontaminate, find_spans
from revcast.llm.html_text import main_text, tag_costs
from revcast.llm.language_model import BACKOFF, _sum_counts, score_texts
from revcast.llm.line_runs import remove_repeated_lines
from revcast.llm.mixing import mix, mix_documents
from revcast.llm.quality_rules import cascade_order, keep_good, repeated_window_words
from revcast.llm.repeated_bytes import find_repeats, pack_ids, unpack_ids
from revcast.llm.store import bucketed
from revcast.llm.simhash import drop_near_copies
from revcast.llm.text import split_words
from revcast.llm.token_files import WordIds, encode_texts, read_tokens, tokenizer_definition, write_tokens
from revcast.llm.url_filter import judge_urls
from revcast.session import new_checkpoint_path

SCHEMA = "doc_id long, text string, lang string, source string, row long, spans string"


def word(i: int) -> str:
    return f"w{i * 7919 % 10007}x"


def prose(start: int, n: int = 60) -> str:
    return " ".join(word(start * 1000 + i) for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, nulls, blanks and repeated rows."""
    shared = prose(50, 30)
    texts = [
        prose(1, 400), prose(1, 400), prose(1, 399) + " other", prose(2), None, "", " \n\t ", "one two", shared + " " + prose(3),
        prose(4) + "\n" + shared, "Ünïcode É " * 5 + shared.upper(), "é" * 3000, "la " * 500,
    ]
    rows = [(i, t, "en", "a" if i % 3 else None, i, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, prose(5), None, "b", 0, None)], SCHEMA).repartition(3).cache()


def test_repeated_words(spark):
    text = " ".join(["a b c d e"] * 2 + ["f"])
    frame = spark.createDataFrame([(text,), ("a b c",), (None,)], "t string").select(split_words(F.col("t")).alias("w"))
    assert [r[0] for r in frame.select(repeated_window_words(F.col("w"))).collect()] == [10, 0, 0]


def test_quality_rules_keep_clean_documents_and_all_columns(docs):
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 3, 8, 9, None}
    assert kept.where("doc_id = 3").count() == 2
    assert keep_good(docs.limit(0)).count() == 0


def test_cascade_puts_the_rule_that_rejects_first(docs):
    rules = {"never": F.lit(False), "always": F.lit(True)}
    assert cascade_order(docs, rules) == ["always", "never"]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, 100 + i) for i in range(9)] + [(5, 5)]
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {100 + i: 100 for i in range(9)}


@pytest.mark.parametrize("pairwise", [16, 1])
def test_close_fingerprints_are_connected(spark, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    rng = np.random.default_rng(3)
    prints = {int(x) for x in rng.integers(0, 2**63, 30)}
    for p in list(prints)[:10]:
        prints |= {p ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (6, 2))}
    prints = sorted(prints)
    root = {p: p for p in prints}
    for _ in prints:
        root = {p: min(root[q] for q in prints if (p ^ q).bit_count() <= 2) for p in prints}
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    got = {r.node: r.root for r in connect(links).collect()}
    assert {p: got.get(p, p) for p in prints} == root


def test_near_copies_leave_one_document(docs):
    kept = simhash.drop_near_copies(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids))
    assert {0, 3, 4, 8, 9, None} <= set(ids) and not {1, 5, 6} & set(ids)
    assert simhash.drop_near_copies(docs.limit(0)).count() == 0


def test_benchmark_passages_are_found_and_removed(spark, docs):
    items = spark.createDataFrame([(7, prose(50, 12)), (8, "one, TWO"), (9, None), (10, "?!")], "item_id long, text string")
    found = {r.doc_id: r for r in find_spans(docs, items, ["doc_id"]).collect()}
    assert {i for i, r in found.items() if r.spans} == {7, 8, 9, 10} and found[4].n_words == 0
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 4
    cleaned = {r.doc_id: r.text for r in decontaminate(docs, items, "spans").collect()}
    assert cleaned[7] == "" and cleaned[3] == prose(3 - 1) and cleaned[4] is None
    assert cleaned[8] == " ".join((prose(50, 30) + " " + prose(3)).split()[12:])
    assert decontaminate(docs, items.limit(0)).count() == docs.count()


def test_repeated_bytes_match_brute_force(docs):
    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    first, want = {}, {}
    for r in source.orderBy("doc_id").collect():
        data = (r.text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 49):
            if first.setdefault(data[p : p + 50], r.doc_id) < r.doc_id:
                gone[p : p + 50] = True
        want[r.doc_id] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in find_repeats(source).collect()} == want
    assert find_repeats(docs.limit(0)).count() == 0 and find_repeats(docs).count() == docs.count()


def test_repeated_lines_go_and_others_stay(spark):
    rows = [(1, "a\nb\n\nc\nd"), (2, "x\na\nb\n\nc\ny"), (3, "a\nb\nz"), (4, None), (5, ""), (5, ""), (None, "a\nb\n\nc\nd")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text, r.n_removed) for r in got if r.text is not None) == [
        ("1", "a\nb\n\nc\nd", 0), ("2", "x\ny", 4), ("3", "a\nb\nz", 0), ("5", "", 0), ("5", "", 0), ("None", "", 5),
    ]


def test_long_lines_and_short_copies_go_without_neighbours(spark):
    long, half = prose(60, 50), prose(61, 30)
    rows = [
        (1, f"a\n{long}\nb\n{half}\n{half} c"), (2, f"x\n {long}\ny"), (3, f"{half}\n\n{half} c\nz"), (4, f"{half}\nz"),
        (5, "few words\nhere"), (6, "few words\nhere\n"), (7, "few words\nthere"), (8, f"{long}\nb"), (9, long),
    ]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == dict(rows) | {2: "x\ny", 3: "z", 6: "", 8: "", 9: ""}


def test_lines_repeated_inside_a_document_stay_once(spark):
    rows = [(1, "a\nb\nc\nx\na\nb\nc\ny"), (1, "d\ne\nf\nd\ne\nf"), (2, "g\ng\ng\ng"), (3, "h\ni\nh\ni")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(1, "a\nb\nc\nx\ny"), (1, "d\ne\nf"), *rows[2:]]


BODY = "<p>" + "word " * 60 + "</p>"
MENU = "<nav><ul>" + "<li><a href='/'>Home page</a></li>" * 9 + "</ul></nav>"


@pytest.mark.parametrize(
    "page, want",
    [
        (f"<article>{BODY}<ul>{'<li>item</li>' * 12}</ul></article>", ["item"] * 12),
        (f"<article>{BODY}<table>{'<tr><td>cell</td><td>two</td></tr>' * 8}</table></article>", ["cell", "two"] * 8),
        (f"<main>{BODY}<ul>{'<li><a href=x>link</a></li>' * 60}</ul><p>last one</p></main>", ["link"] * 60 + ["last", "one"]),
        (f"<div class='article share'>{BODY}</div>", []),
        (f"<div class='content comments-enabled'>{BODY}</div>", []),
        (f"<div id='main' class='no-sidebar'>{BODY}<div class='post-comments'>So true</div></div>", []),
    ],
)
def test_lists_tables_and_named_bodies_stay_in_the_text(page, want):
    labelled = [f"{MENU}<header>Site</header><article><h1>A title</h1>{BODY}</article><div>{MENU}</div>"] * 5  # made-up pages
    text = main_text(f"{MENU}<header>Site</header>{page}<footer>Imprint</footer>", tag_costs(labelled))
    assert text.split() == ["word"] * 60 + want


def test_headline_in_the_header_of_an_article_stays():
    text = main_text(f"<header>Site</header><article><header><h1>A title</h1></header>{BODY}</article>", {})
    assert text.startswith("A title word") and "Site" not in text


def test_removed_lines_match_brute_force(spark):
    rng = np.random.default_rng(8)
    names = [prose(70 + i, n) for i, n in enumerate([1, 2, 3, 20, 30, 35, 55, 1, 2, 28])]
    texts = {i: [names[k] for k in rng.permutation(10)[: rng.integers(1, 9)]] for i in range(60)}
    seen, want = set(), {}
    for i, lines in texts.items():
        gone, new = set(), set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                whole = b - a == len(lines)
                if b - a >= 3 or sum(len(x.split()) for x in run) >= 50 or whole:
                    short = whole and b - a < 3 and sum(len(x.split()) for x in run) < 50
                    new.add((short, run))
                    gone |= set(range(a, b)) if (short, run) in seen else set()
        seen |= new
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    frame = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in texts.items()], "doc_id long, text string").repartition(5)
    assert {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(frame).collect()} == want
    assert sum(n for _, n in want.values()) > 20


def test_long_copies_go_quickly_and_odd_columns_stay(spark):
    long = "\n".join(f"line {i}" for i in range(200_000))
    frame = spark.createDataFrame([(1, long, "u"), (2, long + "\nlast", "v")], "doc_id long, text string, `meta.url` string")
    start = time.monotonic()
    got = {r.doc_id: tuple(r) for r in remove_repeated_lines(frame).collect()}
    assert got == {1: (1, long, "u", 0), 2: (2, "last", "v", 200_000)} and time.monotonic() - start < 60
    assert remove_repeated_lines(frame.limit(0)).isEmpty()


def test_mixture_fills_siblings_first(spark):
    rows = [(i, "x", "p" if i < 10 else "q") for i in range(20)] + [(100 + i, "y", "r") for i in range(80)]
    frame = spark.createDataFrame(rows, "id long, top string, leaf string")
    weights = {("x",): 0.5, ("y",): 0.5, ("x", "p"): 0.9, ("x", "q"): 0.1}
    taken = mix(frame, {"top": F.col("top"), "leaf": F.col("leaf")}, weights, F.lit(1), tokens=60, max_epochs=2).select("doc.*", "epoch")
    counts = Counter(r.leaf for r in taken.collect())
    assert counts == {"p": 20, "q": 10, "r": 30}  # p is full after two epochs; its sibling takes the rest
    assert taken.groupBy("id", "epoch").count().where("count > 1").count() == 0
    assert mix(frame.limit(0), {"top": F.col("top")}, {}, F.lit(1)).count() == 0


def test_huffman_round_trip():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(0, np.uint32), np.full(9, 3, np.uint32), (rng.pareto(0.4, 5000) % 9000).astype(np.uint32)):
        lengths = huffman.code_lengths(np.bincount(ids, minlength=1).astype(np.int64))
        payload, offsets = huffman.encode(ids, lengths, huffman.canonical_codes(lengths))
        assert (huffman.decode(payload, offsets, len(ids), huffman.decoding_table(lengths)) == ids).all()
        assert lengths.max() <= huffman.LIMIT and sum(2.0 ** -int(n) for n in lengths if n) <= 1


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    definition = tokenizer_definition()
    path = new_checkpoint_path(spark, "test-tokens")
    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    write_tokens(source, path, definition)
    tokenizer, start = Tokenizer.from_str(definition), 0
    got = {r.doc_id: r for r in read_tokens(spark, path).collect()}
    for r in source.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        assert (got[r.doc_id].start, got[r.doc_id].ids) == (start, ids)
        start += len(ids)


def test_ids_by_word_equal_those_of_whole_texts():
    # Made up: letters beside marks, symbols, digits, combining characters and the tokenizer's own special token.
    odd = [
        "It's. A.) Ünï... x\u0302. 'S, 3.14 <|endoftext|>. İstanbul. ΣΑΣ A\u030a. b\u0323\u0307, x\u00a0y. क्ष. don't!? we'll; a.'s 'Re:x",
        "", None, "한국어. ﬁn! \x1c.a \x85. ²! ½, Ⅷ. ǅ: ŉ! \x00. a\x00.", "word " * 3000, "long" * 3000,
    ]
    words, texts = WordIds(tokenizer_definition()), pa.array(odd)
    for _ in range(2):  # the second time all words are known
        (ids, sizes), (want, want_sizes) = encode_texts(words, texts), encode_texts(words, texts, by_word=False)
        assert ids.tolist() == want.tolist() and sizes.tolist() == want_sizes.tolist()


def test_scores_equal_a_plain_model(docs):
    source = docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    lower = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [""] for r in source.collect()}
    words, pairs = Counter(), Counter()
    for i, w in lower.items():
        if i % 3:
            words.update(w)
            pairs.update(zip(["", *w], w))
    n, v = sum(words.values()), len(words)
    chance = lambda w: (words[w] + 0.5) / (n + 0.5 * (v + 1))
    for r in score_texts(source, F.col("doc_id") % 3 == 0).collect():
        w = lower[r.doc_id]
        want = sum(math.log10((pairs[a, b] + BACKOFF * chance(b)) / (words[a] + BACKOFF)) for a, b in zip(["", *w], w))
        assert math.isclose(r.score, want, rel_tol=1e-9) and r.n_known == sum(words[x] > 0 for x in w)


def test_main_text_of_pages():
    page = "<nav><a>Home</a></nav><article><h1>T</h1><p>A &amp; b<br>c <b>d</b>e</p><div class=comments>no</div></article><footer>f</footer>"
    costs = tag_costs([page])
    assert main_text(page, costs) == "T A & b c de"
    assert main_text("<div class='side menu'>x y</div><p>One two three<p>four", costs) == "One two three four"
    assert [main_text(p, costs) for p in (None, "", "<p", "<!-- x")] == [""] * 4


def test_a_teaser_does_not_replace_the_text_of_a_page():
    costs = {"article": 2.0, "div": 1.0, "p": 0.05}
    body, teaser = prose(70), "<article>Read this too</article>"
    pages = [
        f"<div><p>{body}</p></div><aside>{teaser}</aside>", f"<div><p>{body}</p></div><div></div>{teaser}",
        f"<div class='sidebar'><article><p>{body}</p></article></div><p>End",
        f"<p>{body[:200]}</p><aside>{teaser}</aside><nav>Home<article><p>{body}</p></article>",
    ]
    assert [main_text(page, costs) for page in pages[:3]] == [body, body, body]
    assert main_text(pages[3], costs).endswith(body)


def test_urls_by_rule_and_by_template(spark):
    rows = [(f"http://A.org/good/{i}", 1) for i in range(40)] + [(f"http://a.org/bad/{i}?q", 0) for i in range(40)]
    rows += [("https://x.example.net/en/1", None), ("ftp://b.net/", None), (None, None), ("no host", None)]
    got = judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()
    assert {(r.template, r.verdict) for r in got if r.host == "a.org"} == {("/good/*", "allow"), ("/bad/*", "block")}
    assert {r.url: (r.host, r.rule, r.verdict) for r in got[:] if r.rule} == {
        "https://x.example.net/en/1": ("x.example.net", "example.net/en/", "allow"), "ftp://b.net/": ("b.net", "net/", "block"),
    }
    assert [r.path for r in got if r.host == ""] == ["", ""]


def test_urls_that_part_deep_in_the_path(spark):
    rows = [(f"http://a.org/a/b/c/d/e/{'good' if i % 2 else 'bad'}/x/{i}", i % 2) for i in range(80)]
    rows += [("http://a.org/" + "deep/" * 300, None)]
    got = judge_urls(spark.createDataFrame(rows, "url string, good int")).collect()
    assert len(got) == 81
    assert {(r.template, r.verdict) for r in got if "deep" not in r.path} == {
        ("/*/*/*/*/*/good/*/*", "allow"), ("/*/*/*/*/*/bad/*/*", "block"),
    }


def test_columns_with_dots_and_clashing_names_stay(spark, docs):
    odd = docs.withColumns({"meta.url": F.lit("u"), "count": F.lit(1), "fp": F.lit("f")})
    items = spark.createDataFrame([("i", prose(50, 30))], "item_id string, text string")
    for result in (keep_good(odd), drop_near_copies(odd), decontaminate(odd, items), mix_documents(odd).select("doc.*")):
        assert result.columns == odd.columns and result.count() > 0
    assert set(odd.columns) < set(remove_repeated_lines(odd).columns)


def test_counts_beyond_32_bits_add_up():
    keys = np.array([5, 9], dtype="<u8").tobytes()
    asked = pa.table({"kind": [1, 1], "shard": [0, 0], "chunk": [1, 2], "keys": [keys] * 2, "counts": [np.array([3 * 10**9, 1], dtype="<u4").tobytes()] * 2})
    totals = _sum_counts(asked).column("totals").to_pylist()
    assert np.frombuffer(totals[0], dtype="<u8").tolist() == [6 * 10**9, 2] and totals[2] is None


def test_packed_ids_stay_whole_and_small():
    ids = np.sort(np.random.default_rng(5).integers(0, 50_000, 10_000))
    assert len(pack_ids(ids)) <= len(ids) + 8
    for some in (ids, ids[:1], np.array([-(2**63), -1, 0, 2**63 - 1])):
        assert (unpack_ids(pa.py_buffer(pack_ids(some)), len(some)) == some).all()


def test_large_rows_reach_tasks_one_group_at_a_time(spark):
    # Made-up rows that one split of a file could hold together.
    rows = bucketed(spark.range(40).select("id", F.repeat(F.lit("x"), 10_000).alias("data")), "id", 8, "large_rows")
    seen = rows.groupBy("id").applyInArrow(lambda t: pa.table({"n": pa.array([t.num_rows], pa.int64())}), "n long")
    assert [r.n for r in seen.collect()] == [1] * 40
    assert "Exchange" not in seen._jdf.queryExecution().executedPlan().toString()
