"""Retrieve the entities relevant to a question from the vector store and build prompts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, substring, when

from hoopmart.functions.text import render_template
from hoopmart.functions.vectors import cosine_similarity, is_valid_nonzero_vector
from hoopmart.operators.exact_search import find_top_k_entities, find_top_k_rows
from hoopmart.operators.joins import lookup_join
from hoopmart.operators.keys import aggregate, top_n_per_key, union_all
from hoopmart.operators.vector_index import VectorIndex
from hoopmart.schemas import ENTITY_KEY, VECTOR_SIZE
from hoopmart.session import materialize

DEFAULT_TOP_K = 5
PREVIEW_LENGTH = 100
NAME_STEM_LENGTH = 4

# Templates for the chat model prompt and the human-readable hit previews.
PROMPT_TEMPLATE = (
    "You are a basketball data analyst. Answer the following question using\n"
    "only the context provided. Be concise and specific.\n\n"
    "Question: {question}\n\nContext:\n{context}\n\nAnswer:"
)
CONTEXT_BLOCK_TEMPLATE = "{entity_name} ({entity_type}):\n{summary}"
BLOCK_SEPARATOR = "\n\n"
HEADLINE_TEMPLATE = "{entity_name} ({entity_type}): similarity={cosine:three_decimals}"


def score_store(store: DataFrame, query_vector: Sequence[float]) -> DataFrame:
    """Score each row's ``similarity`` to ``query_vector``; null if its embedding is invalid."""
    score = cosine_similarity("embedding", query_vector)
    similarity = f"if({is_valid_nonzero_vector('embedding', len(query_vector))}, {score}, null) as similarity"
    return store.selectExpr(*ENTITY_KEY, "entity_name", "summary", similarity)


def search_top_k(
    questions: DataFrame,
    store: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the exact top-k most similar rows for each question, ranked by 1-based ``hit_no``.

    ``top_k`` is the default for questions that do not set their own. Hits are ordered by
    ``similarity``, rounded to six decimal places, with ties broken by the stored column values.
    ``cosine`` is unrounded.
    """
    return find_top_k_rows(
        _build_search_requests(questions, top_k, size),
        store.filter(is_valid_nonzero_vector("embedding", size)),
        [*ENTITY_KEY, "summary", "entity_name"],
    )


def search_top_k_by_type(
    questions: DataFrame,
    store: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the top-k distinct entities of each type, so that players cannot crowd out teams."""
    valid_df = store.filter(is_valid_nonzero_vector("embedding", size))
    return find_top_k_entities(
        _build_search_requests(questions, top_k, size), valid_df, *ENTITY_KEY
    )


def find_similar_entities(
    entities: DataFrame, index_path: str, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Build an index and find each entity's approximate ``top_k`` neighbours of the same type."""
    entities = entities.withColumn("scope", col("entity_type"))
    index = VectorIndex.build(entities, index_path, top_k + 1, blend=0)
    candidates = index.search(entities, ENTITY_KEY, top_k + 1).filter(
        "hit_id != entity_id"
    )
    neighbours = top_n_per_key(
        candidates, ENTITY_KEY, "hit_no", top_k, position="hit_no"
    )
    return neighbours.selectExpr(
        *ENTITY_KEY, "hit_no", "hit_id as neighbour_id", "similarity"
    )


def previews(hits: DataFrame) -> DataFrame:
    """Return a headline and truncated summary for each hit, for manual review."""
    return hits.select(
        "question_id",
        "hit_no",
        render_template(HEADLINE_TEMPLATE).alias("headline"),
        substring("summary", 1, PREVIEW_LENGTH).alias("preview"),
    )


def build_prompts(
    questions: DataFrame, hits: DataFrame, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Return each question's top hit, ``context`` and ``prompt``, all null if it has no hits."""
    hits_by_question = aggregate(
        hits.withColumn("block", render_template(CONTEXT_BLOCK_TEMPLATE)),
        ["question_id"],
        hits="sort_array(collect_list(struct(hit_no, block, entity_type, entity_id, similarity)))",
    )
    question_texts = questions.selectExpr(
        "question_id", "coalesce(question, '') as question"
    )
    return (
        question_texts.join(hits_by_question, "question_id", "left")
        .withColumn("context", array_join("hits.block", BLOCK_SEPARATOR))
        .withColumn("prompt", when(col("hits").isNotNull(), render_template(template)))
        .selectExpr(
            "question_id",
            "bigint(coalesce(array_size(hits), 0)) as hit_count",
            "hits[0].entity_type as best_type",
            "hits[0].entity_id as best_id",
            "hits[0].similarity as best_similarity",
            "context",
            "prompt",
        )
    )


def find_mentioned_entities(questions: DataFrame, store: DataFrame) -> DataFrame:
    """Return entities named in questions (case-insensitive), with question ids in ``named_by``.

    Matching every name against every question would require a cross join. Instead, each offset in
    a question is joined to the name prefixes to get the possible lengths of a name starting there.
    The few resulting candidate substrings are then joined to the full names.
    """
    names = store.filter("entity_name != ''").selectExpr(
        *ENTITY_KEY, "lower(entity_name) as name"
    )
    names = materialize(names.distinct())
    max_name_length = names.selectExpr("coalesce(max(length(name)), 1)").first()[0]
    prefixes = names.selectExpr(
        f"left(name, {NAME_STEM_LENGTH}) as stem", "length(name) as length"
    )
    substrings_expr = (
        f"regexp_extract_all(lower(question), '(?s)(?=(.{{1,{max_name_length}}})).', 1)"
    )
    prefix_lengths = f"sequence(1, least({NAME_STEM_LENGTH}, length(ahead)))"
    candidates = (
        questions.selectExpr("question_id", f"explode({substrings_expr}) as ahead")
        .selectExpr(
            "*", f"explode(transform({prefix_lengths}, n -> left(ahead, n))) as stem"
        )
        .join(aggregate(prefixes, ["stem"], lengths="collect_set(length)"), "stem")
        .selectExpr(
            "question_id", "explode(transform(lengths, n -> left(ahead, n))) as name"
        )
    )
    matches = candidates.distinct().join(
        names.select("name").distinct(), "name", "left_semi"
    )
    mentions = aggregate(matches, ["name"], askers="collect_set(question_id)")
    mentioned_df = lookup_join(names, mentions, ["name"], "inner")
    question_ids_expr = "sort_array(array_distinct(flatten(collect_set(askers))))"
    return aggregate(mentioned_df, ENTITY_KEY, named_by=question_ids_expr)


def search_mentioned_first(
    questions: DataFrame,
    store: DataFrame,
    top_k: int = DEFAULT_TOP_K,
    size: int = VECTOR_SIZE,
) -> DataFrame:
    """Return the top-k distinct entities for each question, ranking mentioned entities first.

    Summaries differ mostly in their numbers, so similarity alone can miss the player that the
    question names.
    """
    requests = _build_search_requests(questions, top_k, size)
    hit_key = ["question_id", *ENTITY_KEY]
    valid_df = store.filter(is_valid_nonzero_vector("embedding", size))
    mentioned_df = lookup_join(
        valid_df, find_mentioned_entities(questions, store), ENTITY_KEY, "inner"
    )
    mention_hits = find_top_k_entities(
        requests, mentioned_df, *ENTITY_KEY, only_for="named_by"
    )
    vector_hits = find_top_k_entities(requests, valid_df, *ENTITY_KEY)
    all_hits = mention_hits.selectExpr("*", "true as named").union(
        vector_hits.selectExpr("*", "false as named")
    )
    candidates = aggregate(
        all_hits, hit_key, named="max(named)", similarity="max(similarity)"
    )
    max_top_k = requests.selectExpr("coalesce(max(top_k), 1)").first()[0]
    order_by = "named desc, similarity desc, entity_type, entity_id"
    ranked_hits = top_n_per_key(
        candidates, ["question_id"], order_by, max_top_k, position="hit_no"
    )
    top_hits = ranked_hits.join(requests, "question_id").filter("hit_no <= top_k")
    return top_hits.select("question_id", "hit_no", *ENTITY_KEY, "named", "similarity")


def compute_mention_recall(
    questions: DataFrame, store: DataFrame, hits: DataFrame
) -> DataFrame:
    """Compute, for each question, the fraction of mentioned entities that appear in its hits."""
    mentioned_df = materialize(find_mentioned_entities(questions, store))
    # Aggregate before exploding so a common name does not fan out to entities x questions rows.
    entity_counts = aggregate(mentioned_df, ["named_by"], entities="count(1)")
    mention_counts = entity_counts.selectExpr(
        "explode(named_by) as question_id", "entities"
    )
    retrieved_df = (
        aggregate(hits, ["question_id", *ENTITY_KEY], hit_no="min(hit_no)")
        .join(mentioned_df, list(ENTITY_KEY))
        .filter("array_contains(named_by, question_id)")
    )
    dfs = [
        questions.select("question_id"),
        mention_counts,
        retrieved_df.select("question_id", "hit_no"),
    ]
    return aggregate(
        union_all(dfs, fill_missing=True),
        ["question_id"],
        named="coalesce(sum(entities), 0)",
        retrieved="count(hit_no)",
        recall="count(hit_no) / sum(entities)",
        first_hit_no="min(hit_no)",
    )


def _build_search_requests(questions: DataFrame, top_k: int, size: int) -> DataFrame:
    top_k_expr = f"coalesce(top_k, {top_k})" if "top_k" in questions.columns else top_k
    valid_df = questions.filter(is_valid_nonzero_vector("embedding", size))
    requests = valid_df.selectExpr(
        "question_id", f"bigint({top_k_expr}) as top_k", "embedding"
    )
    return requests.filter("top_k > 0")
