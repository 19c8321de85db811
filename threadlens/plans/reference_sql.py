"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each entry of ``REFERENCE_SQL`` computes, over views named after the tables,
the rows of the query of the same name.  The SQL is written from the query
definitions independently of the Spark plans (for example tone scoring here
joins the lexicon to each hit's three previous tokens instead of walking a
sorted hit array), so agreement between the two is a real check.  Timestamps
are naive UTC.
"""

from __future__ import annotations

# Unicode White_Space plus U+001C-U+001F, and its ASCII part.
WS = r"\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
AWS = r"\t\n\x0B\f\r \x1C-\x1F"
TOKEN = r"[\p{L}\p{Nd}](?:[^" + WS + r"]*[\p{L}\p{Nd}])?"


def _re(x: str, pattern: str, repl: str) -> str:
    return f"regexp_replace({x}, '{pattern}', '{repl}', 'g')"


def clean_stream(x: str) -> str:
    """The stream cleaning rule, step by step as defined."""
    x = _re(x, "http[^" + WS + "]+", "")
    x = _re(x, r"[^\x00-\x7F]", "")
    x = _re(x, r"[\r\n]", " ")
    x = _re(x, "@[A-Za-z0-9_]+", "")
    for literal in ("#", "RT", ":", '<a href="'):
        x = f"replace({x}, '{literal}', '')"
    x = _re(x, r"\t+", " ")
    x = _re(x, "[^A-Za-z0-9_" + WS + "@#$%^*()<>/|{}~:]", " ")
    return _re(x, " +", " ")


def clean_training(x: str) -> str:
    """The training cleaning rule."""
    x = _re(x, "(?:https?://|www\\.)[^" + WS + "]+", "")
    x = _re(x, "[^A-Za-z0-9" + AWS + "]", "")
    x = f"replace(lower({x}), chr(10), '')"
    x = _re(x, r"\t+", " ")
    return _re(x, " +", " ")


def split_words(x: str) -> str:
    return f"list_filter(regexp_split_to_array({x}, '[{AWS}]+'), lambda w: w <> '')"


def utc_seconds(x: str) -> str:
    return f"make_timestamp(CAST({x} AS BIGINT) * 1000000)"


def utc(x: str) -> str:
    return f"timezone('UTC', {x})"


def _decode_ctes(table: str, prefix: str, fields: list[tuple[str, str]]) -> str:
    """CTEs ``src``, ``js``, ``decoded``: the records of ``table`` on ``prefix`` topics, decoded."""
    extracts = ",\n    ".join(f"json_extract(safe_v, '$.{n}') AS j_{n}" for n, _ in fields)
    cols, bads = [], []
    for n, kind in fields:
        j = f"j_{n}"
        isnull = f"({j} IS NULL OR json_type({j}) = 'NULL')"
        text = f"json_extract_string({j}, '$')"
        if kind == "str":
            cols.append(f"CASE WHEN {isnull} THEN NULL ELSE {text} END AS {n}")
            continue
        if kind == "int":
            ok = (f"(json_type({j}) IN ('BIGINT', 'UBIGINT') AND TRY_CAST({text} AS BIGINT) "
                  f"BETWEEN -2147483648 AND 2147483647)")
            val = f"CAST({text} AS INTEGER)"
        elif kind == "bool":
            ok = f"(json_type({j}) = 'BOOLEAN')"
            val = f"({text} = 'true')"
        elif kind == "dbl":
            ok = f"(json_type({j}) IN ('BIGINT', 'UBIGINT', 'DOUBLE'))"
            val = f"CAST({text} AS DOUBLE)"
        else:
            ok = f"(json_type({j}) = 'ARRAY')"
            val = f"CAST({j} AS VARCHAR[])"
        cols.append(f"CASE WHEN {isnull} OR NOT {ok} THEN NULL ELSE {val} END AS {n}")
        bads.append(f"(NOT {isnull} AND NOT {ok})")
    bad_any = " OR ".join(bads) if bads else "FALSE"
    return f"""src AS (
  SELECT topic, "partition", "offset", kafka_timestamp, value, decode(value) AS v,
         coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) ELSE 'null' END) <> 'OBJECT',
                  TRUE) AS unparsable
  FROM {table} WHERE starts_with(topic, '{prefix}')
), guarded AS (
  SELECT *, CASE WHEN unparsable THEN '{{}}' ELSE v END AS safe_v FROM src
), js AS (
  SELECT *,
    {extracts}
  FROM guarded
), decoded AS (
  SELECT topic, "partition", "offset", kafka_timestamp, value, unparsable,
    {", ".join(cols)},
    (unparsable OR coalesce({bad_any}, FALSE)) AS corrupt
  FROM js
)"""


COMMENT_FIELDS = [("id", "str"), ("name", "str"), ("author", "str"), ("body", "str"), ("subreddit", "str"),
                  ("upvotes", "int"), ("over_18", "bool"), ("timestamp", "int"), ("permalink", "str")]
SUBMISSION_FIELDS = [("id", "str"), ("name", "str"), ("author", "str"), ("title", "str"), ("subreddit", "str"),
                     ("upvotes", "int"), ("upvote_ratio", "dbl"), ("timestamp", "int"), ("permalink", "str"),
                     ("submission_url", "str"), ("num_comments", "int"), ("num_reports", "int"),
                     ("num_duplicates", "int"), ("insertion_timestamp", "int"), ("comments", "arr")]
COMMENT_DECODE = _decode_ctes("comment_messages", "Subreddit_Comments_", COMMENT_FIELDS)
SUBMISSION_DECODE = _decode_ctes("submission_messages", "Subreddit_Submissions_", SUBMISSION_FIELDS)


def tone_ctes(texts: str, keys: list[str], prefix: str = "tone") -> str:
    """CTE ``{prefix}_scores``: keys plus compound, polarity, subjectivity of ``texts(keys..., text)``."""
    k = ", ".join(keys)
    kp = ", ".join(f"p.{c}" for c in keys)
    prev = []
    for d in (1, 2, 3):
        prev.append(f"LEFT JOIN lexicon l{d} ON l{d}.term = CASE WHEN p.pos > {d} THEN lower(p.toks[p.pos - {d}]) END")
    sign = "sign(h.valence)"
    weights = {1: "1.0", 2: "0.95", 3: "0.9"}
    boost = "0.0"
    for d in (1, 2, 3):
        boost = (f"({boost} + CASE WHEN h.k{d} = 'booster' THEN 1.0 * 0.293 * {sign} * {weights[d]} "
                 f"WHEN h.k{d} = 'dampener' THEN -1.0 * 0.293 * {sign} * {weights[d]} ELSE 0.0 END)")
    negs = " + ".join(f"CAST(coalesce(h.k{d} = 'negator', FALSE) AS INTEGER)" for d in (1, 2, 3))
    caps = (f"CASE WHEN h.tok = upper(h.tok) AND h.tok <> lower(h.tok) AND h.has_lower "
            f"THEN 0.733 * {sign} ELSE 0.0 END")
    contrast = ("CASE WHEN h.but_pos IS NULL THEN 1.0 WHEN h.pos < h.but_pos THEN 0.5 "
                "WHEN h.pos > h.but_pos THEN 1.5 ELSE 1.0 END")
    modifier1 = "h.k1 IN ('booster', 'dampener')"
    negated = "coalesce(h.k1 = 'negator', FALSE) OR coalesce(h.k2 = 'negator', FALSE)"
    return f"""{prefix}_toks AS (
  SELECT {k}, text, regexp_extract_all(text, '{TOKEN}') AS toks,
         coalesce(regexp_matches(text, '\\p{{Ll}}'), FALSE) AS has_lower,
         length(text) - length(replace(text, '!', '')) AS bangs
  FROM {texts}
), {prefix}_pos AS (
  SELECT {k}, toks, has_lower, bangs,
         list_position(list_transform(toks, lambda t: lower(t)), 'but') AS but_pos,
         unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
  FROM {prefix}_toks
), {prefix}_hits AS (
  SELECT {kp}, p.tok, p.pos, p.has_lower, p.but_pos, l.valence, l.polarity AS lp, l.subjectivity AS lq,
         l1.kind AS k1, l1.intensity AS i1, l2.kind AS k2, l3.kind AS k3
  FROM {prefix}_pos p JOIN lexicon l ON l.term = lower(p.tok) AND l.kind = 'term'
  {" ".join(prev)}
), {prefix}_terms AS (
  SELECT {", ".join(f"h.{c}" for c in keys)},
    CAST(round(((h.valence + {caps}) + {boost}) * pow(-0.74, {negs}) * {contrast} * 10000000000) AS BIGINT) AS c,
    CASE WHEN {negated} THEN -0.5 ELSE 1.0 END
      * CASE WHEN {modifier1} THEN least(greatest(h.lp * h.i1, -1.0), 1.0) ELSE h.lp END AS p,
    CASE WHEN {modifier1} THEN least(greatest(h.lq * h.i1, 0.0), 1.0) ELSE h.lq END AS q
  FROM {prefix}_hits h
), {prefix}_sums AS (
  SELECT {k}, sum(c) / 10000000000.0 AS s, avg(p) AS pol, avg(q) AS sub FROM {prefix}_terms GROUP BY {k}
), {prefix}_scores AS (
  SELECT {", ".join(f"t.{c}" for c in keys)},
    CASE WHEN t.text IS NULL THEN NULL WHEN coalesce(s.s, 0) = 0 THEN 0.0
         ELSE round((s.s + sign(s.s) * 0.292 * least(t.bangs, 4))
                    / sqrt(pow(s.s + sign(s.s) * 0.292 * least(t.bangs, 4), 2) + 15), 4) END AS compound,
    CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(s.pol, 0.0) END AS polarity,
    CASE WHEN t.text IS NULL THEN NULL ELSE coalesce(s.sub, 0.0) END AS subjectivity
  FROM {prefix}_toks t LEFT JOIN {prefix}_sums s USING ({k})
)"""


STORED_COMMENTS = f"""{COMMENT_DECODE}, valid AS (
  SELECT *, {utc_seconds('timestamp')} AS api_timestamp FROM decoded
  WHERE NOT corrupt AND id IS NOT NULL AND timestamp IS NOT NULL
), latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id, api_timestamp
    ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
), stored_texts AS (
  SELECT id, api_timestamp, {clean_stream('body')} AS text FROM latest
), {tone_ctes('stored_texts', ['id', 'api_timestamp'], 'st')}, stored AS (
  SELECT l.id, l.author, l.subreddit, l.upvotes, l.api_timestamp, t.text AS body,
         s.compound AS sentiment_score_compound, s.polarity AS sentiment_score_polarity,
         s.subjectivity AS sentiment_score_subjectivity, l.value, l.kafka_timestamp, l."partition", l."offset"
  FROM latest l JOIN stored_texts t USING (id, api_timestamp) JOIN st_scores s USING (id, api_timestamp)
)"""

RECORD_SCORES = f"""{COMMENT_DECODE}, valid AS (
  SELECT *, {utc_seconds('timestamp')} AS api_timestamp FROM decoded
  WHERE NOT corrupt AND id IS NOT NULL AND timestamp IS NOT NULL
), record_texts AS (
  SELECT topic, "partition", "offset", {clean_stream('body')} AS text FROM valid
), {tone_ctes('record_texts', ['topic', '"partition"', '"offset"'], 'rt')}, records AS (
  SELECT v.topic, v."partition", v."offset", v.id, v.api_timestamp, v.subreddit, v.upvotes, v.kafka_timestamp,
         s.compound AS sentiment_score_compound, s.polarity AS sentiment_score_polarity,
         s.subjectivity AS sentiment_score_subjectivity
  FROM valid v JOIN rt_scores s USING (topic, "partition", "offset")
)"""

HOURLY = f"""{RECORD_SCORES}, hourly AS (
  SELECT subreddit, time_bucket(INTERVAL 1 HOUR, {utc('kafka_timestamp')}) AS hour,
         sum(upvotes) AS su, count(upvotes) AS nu,
         sum(sentiment_score_compound) AS sc, count(sentiment_score_compound) AS nc,
         sum(sentiment_score_polarity) AS sp, count(sentiment_score_polarity) AS np,
         sum(sentiment_score_subjectivity) AS ss, count(sentiment_score_subjectivity) AS ns
  FROM records WHERE subreddit IS NOT NULL GROUP BY ALL
), snapshots AS (
  SELECT subreddit, hour + INTERVAL 1 HOUR AS snapshot_time,
    sum(su) OVER w / nullif(sum(nu) OVER w, 0) AS upvotes_avg,
    sum(sc) OVER w / nullif(sum(nc) OVER w, 0) AS sentiment_score_compound_avg,
    sum(sp) OVER w / nullif(sum(np) OVER w, 0) AS sentiment_score_polarity_avg,
    sum(ss) OVER w / nullif(sum(ns) OVER w, 0) AS sentiment_score_subjectivity_avg
  FROM hourly WINDOW w AS (PARTITION BY subreddit ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

PANELS = """panels(panel, cohort, metric) AS (VALUES
  ('top_compound', 'top', 'c'), ('top_polarity', 'top', 'p'), ('top_subjectivity', 'top', 's'),
  ('countries_compound', 'countries', 'c'), ('countries_subjectivity', 'countries', 's')
), panel_series AS (
  SELECT p.panel, n.subreddit, n.snapshot_time,
    CAST(CASE p.metric WHEN 'c' THEN n.sentiment_score_compound_avg WHEN 'p' THEN n.sentiment_score_polarity_avg
         ELSE n.sentiment_score_subjectivity_avg END AS DOUBLE) AS value
  FROM snapshots n JOIN communities c ON c.community = n.subreddit JOIN panels p ON p.cohort = c.cohort
  WHERE n.snapshot_time > TIMESTAMP '2026-03-15 00:00:00' AND n.snapshot_time < TIMESTAMP '2026-03-15 06:00:00'
)"""

LATEST_POSTS = f"""{SUBMISSION_DECODE}, valid AS (
  SELECT *, {utc_seconds('timestamp')} AS api_timestamp FROM decoded
  WHERE NOT corrupt AND id IS NOT NULL AND timestamp IS NOT NULL
), latest AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY id, api_timestamp
    ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1
)"""

CLEANED_TOXICITY = f"""cleaned AS (
  SELECT row_id, {clean_training('comment')} AS comment_clean, label FROM toxicity_corpus
)"""

STOP_WORDS_REMOVED = f"""{CLEANED_TOXICITY}, pieces AS (
  SELECT row_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos
  FROM (SELECT row_id, {split_words('comment_clean')} AS ws FROM cleaned WHERE comment_clean IS NOT NULL)
), kept AS (
  SELECT row_id, string_agg(w, ' ' ORDER BY pos) AS text FROM pieces
  WHERE lower(w) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY row_id
), prepared AS (
  SELECT c.row_id, coalesce(k.text, '') AS text, c.label FROM cleaned c LEFT JOIN kept k USING (row_id)
  WHERE c.comment_clean IS NOT NULL
), short AS (
  SELECT row_id, text, label, CAST(length(text) AS INTEGER) AS n_chars FROM prepared
  WHERE label IS NOT NULL AND length(text) < 200
)"""

WORD_COUNTS = f"""{CLEANED_TOXICITY}, counts AS (
  SELECT w AS word, count(*) AS n FROM (
    SELECT unnest({split_words('comment_clean')}) AS w FROM cleaned WHERE comment_clean IS NOT NULL)
  GROUP BY w
)"""


def histogram(series: str, source: str, bins: int) -> str:
    return f"""SELECT '{series}' AS series, b.bin, st.mn + b.bin * st.w AS lower, st.mn + (b.bin + 1) * st.w AS upper,
    (SELECT count(*) FROM {source} x WHERE x.n_chars IS NOT NULL AND (
       CASE WHEN st.w = 0 THEN b.bin = 0
            ELSE x.n_chars >= st.mn + b.bin * st.w
                 AND (x.n_chars < st.mn + (b.bin + 1) * st.w OR b.bin = {bins - 1}) END)) AS rows
  FROM (SELECT CAST(range AS INTEGER) AS bin FROM range({bins})) b,
       (SELECT min(n_chars)::DOUBLE AS mn, max(n_chars)::DOUBLE AS mx,
               (max(n_chars)::DOUBLE - min(n_chars)::DOUBLE) / {bins} AS w FROM {source}) st
  WHERE st.mn IS NOT NULL"""


REFERENCE_SQL = {

    "compound_sentiment_scores": f"""WITH texts AS (SELECT row_id, comment AS text FROM sentiment_corpus),
{tone_ctes('texts', ['row_id'])}
SELECT row_id, compound FROM tone_scores""",

    "polarity_subjectivity_scores": f"""WITH texts AS (SELECT row_id, comment AS text FROM sentiment_corpus),
{tone_ctes('texts', ['row_id'])}
SELECT row_id, polarity, subjectivity FROM tone_scores""",

    "cleaned_training_text": f"""WITH {CLEANED_TOXICITY} SELECT row_id, comment_clean, label FROM cleaned""",

    "clean_text_export": f"""WITH {CLEANED_TOXICITY}
SELECT row_id, comment_clean FROM cleaned WHERE comment_clean IS NOT NULL""",

    "stop_word_removal": f"""WITH {STOP_WORDS_REMOVED} SELECT row_id, text, label FROM prepared""",

    "short_training_texts": f"""WITH {STOP_WORDS_REMOVED} SELECT row_id, text, label, n_chars FROM short""",

    "token_lengths": f"""WITH {CLEANED_TOXICITY}
SELECT row_id, {split_words('comment_clean')} AS words,
  CAST(len({split_words('comment_clean')}) AS INTEGER) AS n_words, CAST(length(comment_clean) AS INTEGER) AS n_chars
FROM cleaned""",

    "word_counts": f"""WITH {WORD_COUNTS} SELECT word, n FROM counts""",

    "top_words": f"""WITH {WORD_COUNTS}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM counts ORDER BY n DESC, word LIMIT 10""",

    "term_weights": f"""WITH {STOP_WORDS_REMOVED}, counts AS (
  SELECT w AS word, count(*) AS n FROM (
    SELECT unnest(list_filter(string_split(text, ' '), lambda s: s <> '')) AS w FROM prepared) GROUP BY w
), top AS (SELECT word, n FROM counts ORDER BY n DESC, word LIMIT 200)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n,
       n / max(n) OVER () AS weight FROM top""",

    "complete_corpus_rows": """SELECT row_id, comment, label FROM toxicity_corpus
WHERE comment IS NOT NULL AND label IS NOT NULL""",

    "length_histogram": f"""WITH {STOP_WORDS_REMOVED}, lens AS (
  SELECT CAST(length(comment_clean) AS INTEGER) AS n_chars FROM cleaned
)
{histogram('all', 'lens', 10)}
UNION ALL
{histogram('short', 'short', 30)}""",

    "sentiment_classes": """SELECT row_id, label, CAST(sign(label) AS INTEGER) AS sentiment,
  CAST(sign(label) AS INTEGER) + 1 AS class_index FROM sentiment_corpus WHERE label IS NOT NULL""",

    "label_distribution": f"""WITH {STOP_WORDS_REMOVED}
SELECT 'toxicity' AS corpus, 'raw' AS stage, label, count(*) AS rows FROM toxicity_corpus GROUP BY label
UNION ALL
SELECT 'toxicity', 'short', label, count(*) FROM short GROUP BY label
UNION ALL
SELECT 'sentiment', 'bucketed', CAST(sign(label) AS INTEGER), count(*) FROM sentiment_corpus
WHERE label IS NOT NULL GROUP BY 3""",

    "corpus_profile": """SELECT corpus, column_name, rows, non_null, 3 AS columns FROM (
  SELECT 'toxicity' AS corpus, 'row_id' AS column_name, count(*) AS rows, count(row_id) AS non_null FROM toxicity_corpus
  UNION ALL SELECT 'toxicity', 'comment', count(*), count(comment) FROM toxicity_corpus
  UNION ALL SELECT 'toxicity', 'label', count(*), count(label) FROM toxicity_corpus
  UNION ALL SELECT 'sentiment', 'row_id', count(*), count(row_id) FROM sentiment_corpus
  UNION ALL SELECT 'sentiment', 'comment', count(*), count(comment) FROM sentiment_corpus
  UNION ALL SELECT 'sentiment', 'label', count(*), count(label) FROM sentiment_corpus)""",

    "post_comment_threads": """WITH posts AS (
  SELECT id, subreddit FROM api_submissions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), comments AS (
  SELECT id, link_id, listing_pos, body FROM api_comments WHERE author IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) = 1
), threads AS (
  SELECT substr(link_id, 4) AS post_id, list(body ORDER BY listing_pos, id) AS bodies
  FROM comments WHERE starts_with(link_id, 't3_') GROUP BY 1
)
SELECT p.id, p.subreddit, coalesce(t.bodies, CAST([] AS VARCHAR[])) AS comments,
  CAST(len(coalesce(t.bodies, CAST([] AS VARCHAR[]))) AS INTEGER) AS comment_count
FROM posts p LEFT JOIN threads t ON t.post_id = p.id""",

    "emoji_flags": r"""WITH t AS (
  SELECT id, fetched_at, title,
    regexp_replace(title, '[\x{1F000}-\x{1FAFF}\x{2600}-\x{27BF}\x{FE0F}\x{200D}]', '', 'g') AS no_emoji
  FROM api_submissions)
SELECT id, timezone('UTC', fetched_at) AS fetched_at, no_emoji AS title_no_emoji, no_emoji <> title AS has_emoji,
  regexp_replace(regexp_replace(no_emoji, '''[\p{L}\p{Nd}_]+', '', 'g'), '\$[0-9.]+', '', 'g') AS title_stripped
FROM t""",

    "classification_metrics": f"""WITH rows AS (
  SELECT row_id, label, {clean_training('comment')} AS c FROM toxicity_corpus
  WHERE comment IS NOT NULL AND label IS NOT NULL
), flagged AS (
  SELECT DISTINCT r.row_id FROM (SELECT row_id, unnest({split_words('c')}) AS w FROM rows) r
  JOIN lexicon l ON l.term = r.w AND l.kind = 'term' AND l.valence <= -2.0
), p AS (
  SELECT r.label, CASE WHEN f.row_id IS NULL THEN 0 ELSE 1 END AS prediction
  FROM rows r LEFT JOIN flagged f USING (row_id)
), s AS (
  SELECT count(*) AS n, sum(CASE WHEN label = prediction THEN 1 ELSE 0 END) AS correct,
    sum((label - prediction) * (label - prediction)) AS sq,
    sum(CASE WHEN label = 1 AND prediction = 1 THEN 1 ELSE 0 END) AS tp,
    sum(CASE WHEN label <> 1 AND prediction = 1 THEN 1 ELSE 0 END) AS fp,
    sum(CASE WHEN label = 1 AND prediction <> 1 THEN 1 ELSE 0 END) AS fn FROM p
), m AS (
  SELECT n, CASE WHEN n > 0 THEN correct / n ELSE 0.0 END AS accuracy,
    CASE WHEN n > 0 THEN sqrt(sq / n) ELSE 0.0 END AS rmse,
    CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
    CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall FROM s
)
SELECT n AS rows, accuracy, rmse, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1 FROM m""",

    "token_id_examples": f"""WITH {STOP_WORDS_REMOVED}, counts AS (
  SELECT w AS word, count(*) AS n FROM (
    SELECT unnest({split_words('comment_clean')}) AS w FROM cleaned WHERE comment_clean IS NOT NULL) GROUP BY w
), vocab AS (
  SELECT word, CAST(row_number() OVER (ORDER BY n DESC, word) + 1 AS INTEGER) AS token_id FROM counts
), pieces2 AS (
  SELECT row_id, unnest(ws) AS w, generate_subscripts(ws, 1) AS pos
  FROM (SELECT row_id, list_filter(string_split(text, ' '), lambda s: s <> '') AS ws FROM short)
), ids AS (
  SELECT p.row_id, list(CAST(coalesce(v.token_id, 1) AS INTEGER) ORDER BY p.pos) AS token_ids
  FROM pieces2 p LEFT JOIN vocab v ON v.word = p.w GROUP BY p.row_id
)
SELECT s.row_id, coalesce(i.token_ids, CAST([] AS INTEGER[])) AS token_ids, s.label
FROM short s LEFT JOIN ids i USING (row_id)""",
}

REFERENCE_SQL["padded_examples"] = REFERENCE_SQL["token_id_examples"].replace(
    "SELECT s.row_id, coalesce(i.token_ids, CAST([] AS INTEGER[])) AS token_ids, s.label\nFROM short s LEFT JOIN ids i USING (row_id)",
    """, enc AS (
  SELECT s.row_id, coalesce(i.token_ids, CAST([] AS INTEGER[])) AS token_ids, s.label
  FROM short s LEFT JOIN ids i USING (row_id)
), lim AS (SELECT least(coalesce(max(len(token_ids)), 0), 512) AS l FROM enc)
SELECT row_id,
  CAST(list_concat(token_ids[1:l], list_transform(range(l - len(token_ids[1:l])), lambda x: 0)) AS INTEGER[])
    AS input_ids,
  CAST(list_concat(list_transform(range(len(token_ids[1:l])), lambda x: 1),
                   list_transform(range(l - len(token_ids[1:l])), lambda x: 0)) AS INTEGER[]) AS attention_mask,
  label
FROM enc, lim""")



def _reasons(decode: str, kind: str) -> str:
    return f"""SELECT * FROM (WITH {decode}
  SELECT '{kind}' AS kind, topic, CAST(timezone('UTC', kafka_timestamp) AS DATE) AS day,
    CASE WHEN unparsable THEN 'unparsable' WHEN corrupt THEN 'bad_field'
         WHEN id IS NULL OR timestamp IS NULL THEN 'missing_key' END AS reason
  FROM decoded)"""

APPENDED_LAST = 'QUALIFY row_number() OVER (PARTITION BY id ORDER BY kafka_timestamp DESC, "partition" DESC, "offset" DESC) = 1'

# Every stored comment with its parent and post; chains are walked one answer at a time.
CONTEXT = f"""{STORED_COMMENTS}, answers AS (
  SELECT *, CASE WHEN json_type(decode(value), '$.parent_id') = 'VARCHAR'
                 THEN json_extract_string(decode(value), '$.parent_id') END AS parent_id FROM stored
), newest AS (SELECT * FROM answers {APPENDED_LAST}
), posts AS (
  SELECT * FROM (WITH {LATEST_POSTS} SELECT id, author, {clean_stream('title')} AS title FROM latest {APPENDED_LAST})
), chain(id, api_timestamp, up, depth) AS (
  SELECT id, api_timestamp, parent_id, 1 FROM answers
  UNION ALL
  SELECT c.id, c.api_timestamp, n.parent_id, c.depth + 1 FROM chain c JOIN newest n ON c.up = 't1_' || n.id
  WHERE c.depth < 1000
), context AS (
  SELECT a.*, coalesce(pc.author, pp.author) AS parent_author, coalesce(pc.body, pp.title) AS parent_text,
         c.up[4:] AS post_id, c.depth, p.title AS post_title, a.sentiment_score_compound AS compound
  FROM answers a LEFT JOIN newest pc ON a.parent_id = 't1_' || pc.id LEFT JOIN posts pp ON a.parent_id = 't3_' || pp.id
  LEFT JOIN chain c ON c.id = a.id AND c.api_timestamp = a.api_timestamp AND starts_with(c.up, 't3_')
  LEFT JOIN posts p ON c.up = 't3_' || p.id
)"""

REFERENCE_SQL["comment_context"] = f"""WITH RECURSIVE {CONTEXT}
SELECT id, api_timestamp, parent_id, parent_author, parent_text, post_id, depth, post_title FROM context"""

REFERENCE_SQL["hostile_reply_pairs"] = f"""WITH RECURSIVE {CONTEXT}
SELECT author, parent_author AS target, count(*) AS replies, count(*) FILTER (WHERE compound < 0) AS negative_replies,
  count(DISTINCT subreddit) FILTER (WHERE compound < 0) AS communities,
  max(api_timestamp) FILTER (WHERE compound < 0) AS last_negative_at
FROM context WHERE author <> parent_author GROUP BY author, parent_author HAVING count(*) FILTER (WHERE compound < 0) > 0"""

REFERENCE_SQL["discussion_tone_by_depth"] = f"""WITH RECURSIVE {CONTEXT}
SELECT post_id, count(*) AS comments, max(depth) AS max_depth, avg(compound) FILTER (WHERE depth = 1) AS top_compound_avg,
  avg(compound) FILTER (WHERE depth > 1) AS reply_compound_avg,
  coalesce(count(*) FILTER (WHERE compound < 0) / nullif(count(compound), 0), 0) AS negative_comment_rate
FROM context WHERE post_id IS NOT NULL GROUP BY post_id"""

REFERENCE_SQL["negativity_drivers"] = f"""WITH {STORED_COMMENTS}, scored AS (
  SELECT subreddit, sentiment_score_compound < 0 AS negative,
         list_distinct(list_transform(regexp_extract_all(body, '{TOKEN}'), lambda t: lower(t))) AS words
  FROM stored WHERE subreddit IS NOT NULL AND sentiment_score_compound IS NOT NULL
), totals AS (SELECT subreddit, count(*) AS n, count(*) FILTER (WHERE negative) AS bad FROM scored GROUP BY subreddit
), held AS (SELECT subreddit, negative, unnest(words) AS word FROM scored
), counts AS (
  SELECT subreddit, word, count(*) AS comments, count(*) FILTER (WHERE negative) AS negative_comments FROM held h
  WHERE NOT EXISTS (FROM stop_words s WHERE s.word = h.word) AND NOT EXISTS (FROM lexicon l WHERE l.term = h.word)
  GROUP BY subreddit, word
)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY negative_comments * n - comments * bad DESC, word) AS rank,
  word, comments, negative_comments, (negative_comments * n - comments * bad) / n AS excess
FROM counts JOIN totals USING (subreddit) WHERE negative_comments * n > comments * bad QUALIFY rank <= 10"""

JUDGED = f"""{RECORD_SCORES}, placed AS (
  SELECT *, time_bucket(INTERVAL 1 HOUR, api_timestamp) AS window_start FROM records
), closed AS (
  SELECT h.window_start, min(r.kafka_timestamp) AS closed_at FROM (SELECT DISTINCT window_start FROM placed) h
  LEFT JOIN records r ON r.api_timestamp >= h.window_start + INTERVAL 62 MINUTE GROUP BY h.window_start
), judged AS (
  SELECT *, window_start + INTERVAL 1 HOUR AS window_end, coalesce(kafka_timestamp > closed_at, false) AS late
  FROM placed JOIN closed USING (window_start) WHERE subreddit IS NOT NULL
)"""
HOUR_MEANS = """avg(upvotes) AS upvotes_avg, avg(sentiment_score_compound) AS sentiment_score_compound_avg,
  avg(sentiment_score_polarity) AS sentiment_score_polarity_avg,
  avg(sentiment_score_subjectivity) AS sentiment_score_subjectivity_avg"""

REFERENCE_SQL["flame_war_starters"] = f"""WITH RECURSIVE {CONTEXT}, hostile AS (
  SELECT * FROM (SELECT * FROM context {APPENDED_LAST}) WHERE compound < 0
), war(starter, id, level) AS (
  SELECT id, id, 0 FROM hostile h WHERE NOT EXISTS (FROM hostile p WHERE h.parent_id = 't1_' || p.id)
  UNION ALL
  SELECT w.starter, h.id, w.level + 1 FROM war w JOIN hostile h ON h.parent_id = 't1_' || w.id
)
SELECT s.id, s.author, s.post_id, s.post_title, count(*) FILTER (WHERE level > 0) AS replies, max(level) AS levels,
  count(DISTINCT h.author) AS people, max(h.api_timestamp) FILTER (WHERE level > 0) AS last_reply_at
FROM war w JOIN hostile h ON h.id = w.id JOIN hostile s ON s.id = w.starter
GROUP BY s.id, s.author, s.post_id, s.post_title HAVING max(level) > 0"""

REFERENCE_SQL["toxicity_vocabulary_drift"] = f"""WITH {STORED_COMMENTS}, {STOP_WORDS_REMOVED}, known AS (
  SELECT w AS word, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS w FROM short) WHERE w <> '' GROUP BY w
), bodies AS (
  SELECT CAST(api_timestamp AS DATE) AS day, {clean_training('body')} AS body FROM latest WHERE body IS NOT NULL
), said AS (
  SELECT day, w AS word, count(*) AS n FROM (SELECT day, unnest({split_words('body')}) AS w FROM bodies)
  WHERE lower(w) NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY day, w
), days AS (
  SELECT day, count(*) AS comments, coalesce((SELECT sum(n) FROM said s WHERE s.day = b.day), 0) AS words FROM bodies b GROUP BY day
), shares AS (
  SELECT d.day, coalesce(s.n, 0) / nullif(d.words, 0) AS p, k.n / (SELECT sum(n) FROM known) AS q
  FROM days d CROSS JOIN known k LEFT JOIN said s ON s.day = d.day AND s.word = k.word
  UNION ALL
  SELECT day, n / words, CASE WHEN EXISTS (FROM known) THEN 0 END FROM said s JOIN days USING (day)
  WHERE NOT EXISTS (FROM known k WHERE k.word = s.word)
), drifts AS (
  SELECT day, sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) WHEN p = 0 THEN 0 END
                  + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) WHEN q = 0 THEN 0 END) / 2 AS drift
  FROM shares GROUP BY day
), unknown AS (
  SELECT day, sum(n) AS n FROM said s WHERE NOT EXISTS (FROM known k WHERE k.word = s.word) GROUP BY day
)
SELECT day, comments, words, coalesce(u.n, 0) AS unknown_words, coalesce(u.n / nullif(words, 0), 0) AS unknown_share, drift
FROM days LEFT JOIN drifts USING (day) LEFT JOIN unknown u USING (day)"""
