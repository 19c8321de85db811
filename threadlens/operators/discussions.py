"""Comments in the discussion they belong to: what each one answers, under which post, and how deep."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.operators.enrich import latest_per_key
from threadlens.operators.filters import top_n_per_group
from threadlens.sources.tables import stored

# What the name of a comment or a post starts with, before its id.
COMMENT_NAME = "t1_"
POST_NAME = "t3_"


def _named(kind: str) -> Column:
    """The id in ``parent_id`` if that names something of this kind, else null."""
    return F.when(F.col("parent_id").startswith(kind), F.expr(f"substring(parent_id, {len(kind) + 1})"))


def parent_name(value: str) -> Column:
    """The name of what a comment answers, from its raw record; null unless it is text."""
    parent = F.from_json(F.col(value).cast("string"), "parent_id variant")["parent_id"]
    return F.when(F.schema_of_variant(parent) == "STRING", parent.cast("string"))


def thread_roots(comments: DataFrame) -> DataFrame:
    """The post above each comment and the number of answers down to it (``id, post_id, depth``).

    ``comments`` has ``id`` (unique) and ``parent_id``.  Every comment points to
    its parent; in each pass it takes over what that one points to, so a chain
    of n answers needs about log2(n) passes, each over a stored table.  Comments
    whose chain meets a missing comment, a name of another kind or a circle are
    left out.  A pass that settles nothing leaves circles only.
    """
    steps = stored(comments.select("id", _named(COMMENT_NAME).alias("_next"), _named(POST_NAME).alias("post_id"),
                                   F.lit(1).alias("depth")), "reply-chains")
    settled, waiting = steps.filter("_next IS NULL"), steps.filter("_next IS NOT NULL")
    before, left = None, waiting.count()
    while left and left != before:
        ahead = settled.unionByName(waiting).select(
            F.col("id").alias("_next"), F.col("_next").alias("_after"), "post_id", F.col("depth").alias("_further"))
        moved = stored(waiting.drop("post_id").join(ahead, "_next", "left").select(
            "id", F.col("_after").alias("_next"), "post_id",
            (F.col("depth") + F.coalesce("_further", F.lit(0))).alias("depth")), "reply-chains")
        settled, waiting = settled.unionByName(moved.filter("_next IS NULL")), moved.filter("_next IS NOT NULL")
        before, left = left, waiting.count()
    return settled.filter("post_id IS NOT NULL").select("id", "post_id", "depth")


def with_context(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Add to every comment its parent's author and text, its post's id and title, and its depth.

    ``comments`` has ``id, parent_id, author, body``, ``posts`` has ``id,
    author, title``, both the columns that order records by append time.  Of
    several rows with one id, the one appended last is the parent.  A parent
    or post that is not stored leaves its columns null; ``post_id`` and
    ``depth`` are null where ``thread_roots`` finds no post.
    """
    newest, newest_posts = latest_per_key(comments, ["id"]), latest_per_key(posts, ["id"])
    answered = newest.join(thread_roots(newest.select("id", "parent_id")), "id", "left").select(
        F.concat(F.lit(COMMENT_NAME), "id").alias("parent_id"), F.col("author").alias("parent_author"),
        F.col("body").alias("parent_text"), F.col("post_id").alias("_post"), F.col("depth").alias("_above"))
    answered = answered.unionByName(newest_posts.select(
        F.concat(F.lit(POST_NAME), "id").alias("parent_id"), F.col("author").alias("parent_author"),
        F.col("title").alias("parent_text")), allowMissingColumns=True)
    placed = comments.join(answered, "parent_id", "left").withColumns({
        "post_id": F.coalesce(_named(POST_NAME), "_post"),
        "depth": F.when(_named(POST_NAME).isNotNull(), 1).otherwise(F.col("_above") + 1)})
    titles = newest_posts.select(F.col("id").alias("post_id"), F.col("title").alias("post_title"))
    return placed.drop("_post", "_above").join(titles, "post_id", "left")


def reply_pairs(context: DataFrame) -> DataFrame:
    """Who answers whom with negative comments (compound below 0): a row per author and target with at least one."""
    negative = F.col("compound") < 0
    replies = context.filter(F.col("author") != F.col("parent_author"))
    return replies.groupBy("author", F.col("parent_author").alias("target")).agg(
        F.count("*").alias("replies"), F.count_if(negative).alias("negative_replies"),
        F.count_distinct(F.when(negative, F.col("subreddit"))).alias("communities"),
        F.max(F.when(negative, F.col("api_timestamp"))).alias("last_negative_at")).filter("negative_replies > 0")


def war_starters(context: DataFrame) -> DataFrame:
    """Negative comments that answer no negative one, with the chains of negative replies below them.

    ``context`` is what ``with_context`` returns, with ``compound``; of several
    rows with one id, the one appended last counts.  A row per starter with at
    least one reply: the replies at any depth, how many ``levels`` they reach,
    the people involved and the last reply's time.
    """
    hostile = stored(latest_per_key(context, ["id"]).filter("compound < 0").select(
        "id", "parent_id", "author", "post_id", "post_title", "api_timestamp"), "negative-comments")
    answered = hostile.select(F.concat(F.lit(COMMENT_NAME), "id").alias("parent_id"), F.lit(True).alias("_hostile"))
    # A starter ends its chains as a post would, under its own id.
    ends = F.when(F.col("_hostile"), F.col("parent_id")).otherwise(F.concat(F.lit(POST_NAME), "id"))
    chains = thread_roots(hostile.join(answered, "parent_id", "left").select("id", ends.alias("parent_id")))
    placed = hostile.join(chains.select("id", F.col("post_id").alias("_starter"), (F.col("depth") - 1).alias("_level")), "id")
    reply = F.col("_level") > 0
    wars = placed.groupBy("_starter").agg(
        F.max(F.when(~reply, F.struct("author", "post_id", "post_title"))).alias("_first"), F.count_if(reply).alias("replies"),
        F.max("_level").cast("int").alias("levels"), F.count_distinct("author").alias("people"),
        F.max(F.when(reply, F.col("api_timestamp"))).alias("last_reply_at"))
    return wars.filter("replies > 0").select(F.col("_starter").alias("id"), "_first.*", "replies", "levels", "people", "last_reply_at")


def tone_by_depth(context: DataFrame) -> DataFrame:
    """Per post: its comments, their greatest depth, mean tone of direct answers and of deeper ones, negative share."""
    compound, scored = F.col("compound"), F.count("compound")
    return context.filter("post_id IS NOT NULL").groupBy("post_id").agg(
        F.count("*").alias("comments"), F.max("depth").alias("max_depth"),
        F.avg(F.when(F.col("depth") == 1, compound)).alias("top_compound_avg"),
        F.avg(F.when(F.col("depth") > 1, compound)).alias("reply_compound_avg"),
        F.when(scored > 0, F.count_if(compound < 0) / scored).otherwise(F.lit(0.0)).alias("negative_comment_rate"))


def marking_words(comments: DataFrame, words: Column, ignored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each community that its negative comments hold most in excess of their share.

    ``words`` lists a comment's words, each once; those in ``ignored`` (one
    column, ``word``) don't count.  ``excess`` is the number of negative
    comments with the word, less what the community's negative share would
    give; ties are told apart by whole numbers, not by rounded ones.
    """
    negative = F.col("compound") < 0
    totals = comments.groupBy("subreddit").agg(F.count("*").alias("_all"), F.count_if(negative).alias("_bad"))
    held = comments.select("subreddit", negative.alias("_negative"), F.explode(words).alias("word"))
    counts = held.join(ignored, "word", "left_anti").groupBy("subreddit", "word").agg(
        F.count("*").alias("comments"), F.count_if("_negative").alias("negative_comments"))

    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(18,0)")

    over = whole("negative_comments") * whole("_all") - whole("comments") * whole("_bad")
    marked = counts.join(totals, "subreddit").withColumn("_over", over).filter("_over > 0")
    ranked = top_n_per_group(marked, ["subreddit"], [F.col("_over").desc(), F.col("word").asc()], n)
    return ranked.select("subreddit", "rank", "word", "comments", "negative_comments",
                         (F.col("_over").cast("double") / F.col("_all")).alias("excess"))
