"""The corpus operators on small made-up tables, with nulls, empty texts, ties and repeated rows."""

from __future__ import annotations

import base64
import hashlib
import random

from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, rows):
    """Documents with an extra column whose name an operator might use itself."""
    return spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, _text string")


def test_archive_round_trip(spark, tmp_path):
    from threadlens.llm.warc import export_warc, read_archive, write_archive

    rows = [(1, "http://a", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://c", ""), (5, "u", "z")]
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    back = {r.page_id: r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in back.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert bytes(back[page_id].payload) == payload and back[page_id].payload_bytes == len(payload)
        assert back[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    export_warc(spark, str(tmp_path / "a"), str(tmp_path / "w"))
    files = b"".join(p.read_bytes() for p in (tmp_path / "w").glob("part-*"))
    assert files.count(b"WARC/1.1\r\n") == 5 and "\r\n\r\n<p>é</p>\r\n\r\n".encode() in files


def test_exact_duplicates(spark):
    from threadlens.llm.exact_dedup import exact_duplicates

    docs = documents(spark, [(1, "Ab", "s"), (2, "aB", "s"), (3, "É", "s"), (4, "é", "s"), (5, None, "s"), (6, "", None), (None, "ab", "s")])
    for limit in (1_000, 0):
        rows = exact_duplicates(docs, broadcast_rows=limit).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows} == {
            (1, 2, 3, False), (2, 2, 3, True), (None, 2, 3, False), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)}
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_document_copies_keep_repeated_rows_and_rows_without_id(spark, tmp_path):
    from threadlens.llm.queries import document_copies

    documents(spark, [(1, "Ab", "s"), (1, "Ab", "s"), (None, "ab", "s"), (2, "c", "s")]).write.parquet(str(tmp_path / "documents.parquet"))
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("ab", "c")}
    got = sorted((str(r.doc_id), r.keep_id, r.group_size, r.kept, r.text_sha256) for r in document_copies(spark, str(tmp_path)).collect())
    assert got == [("1", 1, 3, True, digest["ab"])] * 2 + [("2", 2, 1, True, digest["c"]), ("None", 1, 3, False, digest["ab"])]


def test_repeated_lines(spark):
    from threadlens.llm.line_dedup import drop_repeated_lines

    long, short = " ".join(prose(1, 60)), " ".join(prose(2, 10))
    run = "\n".join(" ".join(prose(10 + i, 12)) for i in range(6))
    texts = {1: f"first\n{long}\n{short}", 2: f"{short}\nsecond\n\n  {long}\n\nend", 3: f"a b\n{run}\nc d", 4: f"e\n{run}\nf", 5: None, 6: "", 7: short}
    got = {r.doc_id: r for r in drop_repeated_lines(documents(spark, [(i, t, "s") for i, t in texts.items()])).collect()}
    assert {i: r.text for i, r in got.items()} == texts | {2: f"{short}\nsecond\n\nend", 4: "e\nf"}
    assert got[4].n_removed == 6 and got[5].n_lines == 0


def test_near_duplicates_match_all_pairs(spark):
    from threadlens.llm.near_duplicates import near_duplicates

    rows, base = [], prose(3, 200)
    for i in range(40):  # copies of one text, a word or two replaced
        words = list(base)
        for at in random.Random(i).sample(range(200), i % 3):
            words[at] = "changed"
        rows.append((i, " ".join(words), "s"))
    rows += [(100 + i, " ".join(prose(100 + i, 120)), "s") for i in range(20)] + [(200, None, "s"), (201, "", "s"), (202, "Two words", "s"), (203, "two  words", "s"), (None, "x", "s")]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, rows)).collect()}

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(t) for i, t, _ in rows if i is not None}
    classes = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and classes[a] != classes[b]:
                low, high = sorted((classes[a], classes[b]))
                classes = {i: low if c == high else c for i, c in classes.items()}
    assert {i: r.class_id for i, r in got.items() if i is not None} == classes
    assert got[None].class_id is None and got[200].n_links == 0 and got[203].n_links == 1


def test_versions_of_one_text_are_one_class(spark, monkeypatch):
    from threadlens.llm import near_duplicates as module

    base = [f"v{i}" for i in range(200)]
    rows = []
    for i in range(60):  # versions are close to the text with id 30, and most are not close to each other
        words = list(base)
        for at in random.Random(i).sample(range(5, 195, 5), 3 if i != 30 else 0):
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words), "s"))
    rows.append((60, rows[30][1], "s"))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for _, t, _ in rows[:60])]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    for block in (1_024, 16):
        monkeypatch.setattr(module, "TEXTS_PER_BLOCK", block)
        monkeypatch.setattr(module, "SIGNATURES_PER_BLOCK", block)
        got = {r.doc_id: r for r in module.near_duplicates(documents(spark, rows)).collect()}
        assert {(r.class_id, r.class_size) for r in got.values()} == {(0, 61)}
        assert [got[i].n_links for i in range(61)] == [n + (i == 30) for i, n in enumerate(links)] + [links[30] + 1]


def test_sorted_paths_show_the_longest_shared_prefix():
    import pandas as pd

    from threadlens.llm.near_duplicates import DEPTH, _longest_shared

    pick = random.Random(4)
    rows = sorted((pick.randrange(2), bytes(pick.choices([1, 2, 3], k=DEPTH)), i) for i in range(300))
    got = next(_longest_shared(iter([pd.DataFrame(rows, columns=["_tree", "_path", "_id"])])))["_longest"].tolist()

    def shared(a, b):
        return next((n for n in range(DEPTH, 0, -1) if a[0] == b[0] and a[1][:n] == b[1][:n]), 0)

    assert got[1:-1] == [max(shared(a, b) for b in rows if b is not a) for a in rows[1:-1]] and got[0] == got[-1] == DEPTH


def test_near_duplicates_reach_the_target_recall(spark):
    from threadlens.llm.near_duplicates import near_duplicates

    rows, similar = [], set()
    for i in range(400):  # pairs of which most are close to the threshold
        words = prose(1_000 + i, 150)
        other = list(words)
        for at in random.Random(i).sample(range(5, 145, 6), 1 + i % 4):
            other[at] = "changed"
        sets = [{tuple(w[j : j + 5]) for j in range(len(w) - 4)} for w in (words, other)]
        if len(sets[0] & sets[1]) >= 0.8 * len(sets[0] | sets[1]):
            similar.add(2 * i)
        rows += [(2 * i, " ".join(words), "s"), (2 * i + 1, " ".join(other), "s")]
    found = {r.class_id for r in near_duplicates(documents(spark, rows)).filter("class_size = 2").collect()}
    assert len(similar) > 200 and found <= similar and len(found) >= 0.98 * len(similar)


def test_benchmark_overlaps(spark):
    from threadlens.llm.decontamination import benchmark_overlaps

    item, other = prose(5, 40), prose(6, 9)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    docs = documents(spark, [(1, " ".join(prose(7, 50) + item + prose(8, 5)), "s"), (2, " ".join(prose(9, 20) + changed).upper() + "!", "s"),
                             (3, " ".join(prose(10, 300)), "s"), (4, None, "s"), (5, "", "s"), (6, "x " + ", ".join(other), "s"), (7, " ".join(item[:7]), "s")])
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "w1 w2"), (4, " ".join(other))], "item_id long, text string")
    for rows in (1_000_000, 40):
        got = benchmark_overlaps(docs, benchmark, broadcast_rows=rows).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (2, 1), (6, 4)}


def test_seeds_hit_every_accepted_replacement(spark):
    from itertools import combinations

    from threadlens.llm.decontamination import LONG_ITEM, MASKS, SHORT_MASKS, benchmark_overlaps

    for length in range(8, 14):
        masks = MASKS if length >= LONG_ITEM else SHORT_MASKS
        seeds = [{at + i for i, bit in enumerate(mask) if bit == "1"} for mask in masks for at in range(length - len(mask) + 1)]
        for replaced in combinations(range(length), length // 5):
            assert any(seed.isdisjoint(replaced) for seed in seeds), (length, replaced)

    items = {1: prose(20, 40), 2: prose(21, 8), 3: prose(22, 10), 4: prose(23, 13)}
    replaced = {1: range(4, 40, 5), 2: [3], 3: [3, 6], 4: [4, 8]}
    rows = [(i, " ".join("other" if at in replaced[i] else w for at, w in enumerate(words)), "s") for i, words in items.items()]
    rows.append((5, " ".join(["other"] * 2 + items[2][2:]), "s"))  # six of eight agree: too few
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(spark, rows), benchmark).collect()} == {(i, i) for i in items}


def test_small_source_meets_its_target_beside_a_large_one(spark):
    from threadlens.llm.mixing import mix_sources

    # 400 million words: a 262,144th of them is more than a tenth of the small source's target.
    large = spark.range(400).select("id", F.repeat(F.lit("w "), 1_000_000).alias("text"), F.lit("a").alias("source"))
    small = spark.range(10_000, 10_050).select("id", F.repeat(F.lit("w "), 100).alias("text"), F.lit("b").alias("source"))
    got = mix_sources(large.unionByName(small), id_column="id").filter("id >= 10000").collect()
    assert {r.target for r in got} == {15_000.0} and sum(r.taken for r in got) == 15_000


def test_mix_comes_near_its_targets(spark):
    from threadlens.llm.mixing import mix_sources

    rows = [(i, " ".join(prose(i, 1 + i % 90)), ["a", "b", "c", None][min(3, i % 7)]) for i in range(400)] + [(900, None, "a"), (901, "", "e")]
    got = mix_sources(documents(spark, rows)).collect()
    source = {i: s for i, _, s in rows}
    sizes, taken, targets = {}, {}, {}
    for r in got:
        s = source[r.doc_id]
        sizes[s], taken[s], targets[s] = sizes.get(s, 0) + r["size"], taken.get(s, 0) + r.taken, r.target
        assert r.taken <= 3 * r["size"]
    order = sorted((s for s in sizes if s is not None)) + [None]
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, full, left = {}, set(), sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        share = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        want |= share | {s: 3 * sizes[s] for s in over}
        if not over:
            break
        full |= set(over)
        left -= sum(3 * sizes[s] for s in over)
    assert len(got) == len(rows)
    for s in order:
        assert abs(targets[s] - want[s]) < 1e-6 * max(1, want[s]) and abs(taken[s] - want[s]) <= 0.02 * want[s] + 5


def test_mix_schedule_spreads_every_source_evenly(spark):
    from threadlens.llm.mixing import mix_schedule, mix_sources

    rows = [(i, " ".join(prose(i, 1 + i % 90)), "abc"[min(2, i % 7)]) for i in range(300)] + [(1, "two words", "b"), (1, "two words", "b"), (None, "x y z", "c"), (901, None, "a")]
    docs = documents(spark, rows)
    pieces = sorted(mix_schedule(docs, block_words=16).collect(), key=lambda p: (p.slot, p.first_word))
    taken = {}
    for p in pieces:
        taken[p.doc_id] = taken.get(p.doc_id, 0) + p.words
    whole = mix_sources(docs, block_words=16).collect()
    assert len(whole) == len(rows)
    for doc_id in {r.doc_id for r in whole}:
        assert taken.get(doc_id, 0) == sum(r.taken for r in whole if r.doc_id == doc_id)

    # A slot belongs to one source and holds at most a block; every stretch of the mix has nearly the shares of the whole.
    source, slots = {i: s for i, _, s in rows}, {}
    for p in pieces:
        slots.setdefault(p.slot, []).append((source[p.doc_id], p.words))
    assert all(len({s for s, _ in held}) == 1 and sum(n for _, n in held) <= 16 for held in slots.values())
    order = [held[0][0] for _, held in sorted(slots.items())]
    for s in "abc":
        share = order.count(s) / len(order)
        assert all(abs(order[:n].count(s) - share * n) < 6 for n in range(len(order)))


def test_language_model_on_held_out_texts(spark):
    from threadlens.llm.language_id import identify_language, train_language_model

    stems = {"aa": ["the", "thing", "water", "house"], "bb": ["über", "schön", "nicht", "haus"]}
    rows = [(i, " ".join(random.Random(i).choices(stems[lang], k=12)), lang) for i in range(120) for lang in [("aa", "bb")[i % 2]]]
    docs = documents(spark, rows + [(500, None, "aa"), (501, "12 !", "bb"), (502, "the thing", None)])
    model = train_language_model(docs.filter("doc_id < 80 or doc_id >= 500"), lang_column="source")
    got = {r.doc_id: r for r in identify_language(docs, model).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang in rows[80:])
    assert [(got[i].lang_pred, got[i].accepted) for i in (500, 501)] == [("und", False)] * 2
    empty = train_language_model(docs.limit(0), lang_column="source")
    assert {r.lang_pred for r in identify_language(docs, empty).collect()} == {"und"}


def test_personal_data_patterns_match_plain_regexes():
    import re

    from threadlens.llm.pii import pattern_spans

    # Made-up text from pieces of addresses and numbers, many of them broken.
    pieces = ["a.b@c.de", "@", "x@y", "@z.org", "1.2.3.4", "300.1.1.1", ".5", "4111 1111-1111 1111", "4111111111111112", "+1 (555) 010-9999", "+1", " ", " ", "é", "7", "-"]
    for seed in range(400):
        text = "".join(random.Random(seed).choices(pieces, k=12))
        emails = [(m.start(), "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = [(m.start(), "ip", m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        got = pattern_spans(text)[0]
        assert [s for s in got if s[1] == "email"] == emails and [s for s in got if s[1] == "ip"] == ips
    assert [s[1] for s in pattern_spans("4111 1111-1111 1111 x +1 (555) 010-9999")[0]] == ["card", "phone"]


def test_personal_data_by_the_field(spark):
    from threadlens.llm.pii import find_personal_data, train_pii_model

    # Made-up numbers; the last text has one that no pattern covers.
    rows = [(i, f"call +1 ({i % 900 + 100}) 555-{i % 9000 + 1000} about section {i % 9} today", "s") for i in range(150)]
    rows += [(900, "call (415) 555-2671 today", "s"), (901, None, "s"), (902, "no data", "s")]
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in find_personal_data(docs, train_pii_model(docs)).collect()}
    assert all(got[i].n_phone == 1 and got[i].n_other == 0 for i in range(150))
    assert got[901].spans == got[902].spans == "" and got[900].n_phone == 0


def test_main_text_without_template(spark):
    from threadlens.llm.html_text import extract_main_text

    page = ("<html><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We bake</div><div><h2>{0}</h2><p>Text &amp;\n more {0}<br>line"
            "<p>Second {0} is a longer paragraph</div><div>Made with care</div><form>Name</form><script>if (a<b) '</p>'</script><footer>(c)</footer>")
    rows = [(i, f"http://h/{i}", page.format(f"n{i}")) for i in range(8)] + [(20, None, None), (21, "x", ""), (22, "http://o/", "<main>a < b<ul><li>c</main>d")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3].text == "n3\n\nText & more n3 line\n\nSecond n3 is a longer paragraph"
    assert got[20].text == got[21].text == "" and got[22].text == "a < b\n\nc" and got[3].n_chars == len(got[3].text)


def test_names_do_not_remove_the_article(spark):
    from threadlens.llm.html_text import extract_main_text

    page = "<body><div class='{0}'><p>The article {1} is here</p><div class='share'>Share {1}</div></div><div class='comment'>Nice {1}</div>"
    rows = [(i, f"http://h/{i}", page.format(["content no-sidebar", "post share-enabled"][i % 2], f"n{i}")) for i in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"The article n{i} is here" for i in range(8)}


def test_a_marked_teaser_is_not_the_article_and_comments_are_not_part_of_it(spark):
    from threadlens.llm.html_text import extract_main_text

    teaser = "<div><p>The article {0} is long enough to be one</p></div><article><p>Read {0} next</p></article>"
    # Made-up comments of readers, longer than the article.
    comments = "<article><p>The article {0} is short</p><section id='comments'><p>" + "I say {0} again. " * 12 + "</p></section></article>"
    rows = [(i, f"http://h{i % 2}/{i}", "<body>" + (comments if i % 2 else teaser).format(f"n{i}")) for i in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"The article n{i} is short" for i in range(1, 12, 2))
    assert all(got[i].startswith(f"The article n{i} is long") for i in range(0, 12, 2))


def test_tree_matching_is_the_best_there_is():
    from functools import cache

    from threadlens.llm.page_tree import Node, aligned

    def tree(seed, depth=3):
        pick = random.Random(seed)
        if depth == 0 or pick.random() < 0.3:
            return Node("#", text=pick.choice("xyz"))
        return Node(pick.choice("ab"), children=[tree(pick.random(), depth - 1) for _ in range(pick.randint(0, 3))])

    plain = lambda n: (n.label, n.text, tuple(map(plain, n.children)))

    @cache
    def best(here, there):  # over all ways to pair two lists in order
        if not here or not there:
            return 0
        (label, text, inner), (label_b, text_b, inner_b) = here[0], there[0]
        pair = 0 if label != label_b else 1 + (text == text_b) if label == "#" else 1 + best(inner, inner_b)
        return max(best(here[1:], there), best(here, there[1:]), pair + best(here[1:], there[1:]))

    for seed in range(300):
        one, other = tree(seed), tree(seed + 1000)
        assert aligned(one, other)[0] == best((plain(one),), (plain(other),))


def test_very_long_pages_are_aligned_in_linear_time():
    import time

    from threadlens.llm.page_tree import aligned, read_page

    pages = [read_page("<div>" + "".join(f"<p>{word if i % 1000 else 'shared'} {i}</p>" for i in range(20_000)) + "</div>") for word in ("one", "two")]
    start = time.perf_counter()
    pairs = aligned(*pages)[1]
    assert time.perf_counter() - start < 20 and sum(a.text == b.text for a, b in pairs) == 20


def test_a_stub_does_not_hide_the_template(spark):
    from threadlens.llm.html_text import extract_main_text

    page = "<body><div><p>The article n{0} is longer than the notice</p></div><div>Made with care</div>"
    rows = [(i, f"http://h/{i}", page.format(i)) for i in range(9)] + [(9, "http://h/9", "<p>Gone")]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"The article n{i} is longer than the notice" for i in range(9)} | {9: "Gone"}


def test_text_after_deeply_nested_elements_stays_in_the_article():
    from threadlens.llm.page_tree import blocks, read_page

    page = f"<div><article><p>before</p>{'<div>' * 150}deep{'</div>' * 150}<p>after</p></article></div><p>outside</p>"
    assert [(b.text, b.article) for b in blocks(read_page(page))] == [("before", True), ("deep", True), ("after", True), ("outside", False)]


def test_arguments_with_half_characters_and_union_types():
    import json

    from threadlens.llm.tool_calls import argument_problem, canonical_json

    # Made-up arguments: a log that cut an emoji in half, and types a tool may leave open.
    cut = json.loads('{"q": "a\\ud83d", "n": null}')
    written = canonical_json(cut)
    assert written == '{"n":null,"q":"a\\ud83d"}' and json.loads(written.encode()) == cut
    schema = {"properties": {"q": {"type": ["string", "null"]}, "n": {"type": "null"}, "any": {"type": "date"}}}
    assert argument_problem(cut | {"any": 1}, schema) is None
    assert argument_problem({"q": 1}, schema) == "q is not of type string or null" and argument_problem({"n": True}, schema)


def test_tool_calls_are_linked_ordered_and_validated(spark):
    from threadlens.llm.tool_calls import format_tool_conversations

    # A made-up conversation: the second call needs the first one's result but was logged before it.
    calls = [("b", "get", '{"of": {"$result": "a"}}'), ("a", "find", '{"q":  "x", "n": 1}'), ("c", "find", '{"n": true}'), ("d", "find", "{"),
             ("e", "get", '{"of": {"$result": "f"}}'), ("f", "get", '{"of": {"$result": "e"}}')]
    rows = [(1, 0, "user", "hi", None, None), (1, 1, "assistant", None, calls, None), (1, None, None, None, None, None)]
    rows += [(1, 2, "tool", f"r{i}", None, i) for i in "abcdefz"]
    schemas = {"find": {"properties": {"q": {"type": "string"}, "n": {"type": "integer"}}, "required": ["q"]}, "get": {"properties": {"of": {"type": "string"}}}}
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string")
    out = format_tool_conversations(df, schemas).collect()
    call = {r.call_id: r for r in out if r.kind == "call"}
    result = {r.call_id: r for r in out if r.kind == "result"}
    assert {i: r.problem for i, r in call.items()} == {"a": None, "b": None, "c": "missing q", "d": "arguments are not JSON",
                                                       "e": "calls wait for each other", "f": "calls wait for each other"}
    assert call["a"].step < call["b"].step < result["b"].step and result["z"].problem == "no call"
    assert call["a"].json == '{"role":"assistant","tool_call":{"arguments":{"n":1,"q":"x"},"id":"a","name":"find"}}'
    assert len(out) == 2 + 6 + 7
