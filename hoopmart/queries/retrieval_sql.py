"""DuckDB SQL for exact vector search and prompt building. Chat model answers are not covered."""

from hoopmart.queries.common_sql import is_usable_vector_sql
from hoopmart.queries.embeddings_sql import ENTITY_RECORDS, with_hashed_vector

_COSINE = """list_dot_product(q.vector, e.vector)
    / (sqrt(list_dot_product(q.vector, q.vector)) * sqrt(list_dot_product(e.vector, e.vector)))"""


def _usable_vectors_sql(relation: str) -> str:
    vector_expr = "[coalesce(x, 0)::double for x in embedding]"
    return f"(select *, {vector_expr} as vector from {relation} where {is_usable_vector_sql('embedding')})"


def _similarity_scores_sql(
    questions: str = "questions", store: str = "entity_embeddings"
) -> str:
    return f"""(
        select question_id, coalesce(top_k, 5) as wanted, entity_type, entity_id, entity_name,
            summary, {_COSINE} as cosine, round(cosine, 6) as similarity
        from {_usable_vectors_sql(questions)} as q, {_usable_vectors_sql(store)} as e)"""


def _hits(scores: str) -> str:
    return f"""(
        select *, row_number() over (partition by question_id
            order by similarity desc, entity_type, entity_id, summary, entity_name) as hit_no
        from {scores} qualify hit_no <= wanted)"""


def _prompts_sql(hits: str) -> str:
    return f"""(
        select question_id, asked_at, count(hit_no) as hit_count,
            arg_min(entity_type, hit_no) as best_type, arg_min(entity_id, hit_no) as best_id,
            max(similarity) as best_similarity,
            string_agg(entity_name || ' (' || entity_type || '):\n' || summary, '\n\n'
                order by hit_no) as context,
            'You are a basketball data analyst. Answer the following question using\n'
                || 'only the context provided. Be concise and specific.\n\nQuestion: '
                || coalesce(question, '') || '\n\nContext:\n' || context || '\n\nAnswer:' as prompt
        from questions left join {hits} using (question_id)
        group by question_id, asked_at, question)"""


_STORE_HITS = _hits(_similarity_scores_sql())
STORE_PROMPTS = _prompts_sql(_STORE_HITS)

SIMILARITY_SCAN = f"""
    with q as (from {_usable_vectors_sql("questions")} order by asked_at desc, question_id desc limit 1)
    select question_id, entity_type, entity_id, entity_name, summary, {_COSINE} as similarity
    from q, {_usable_vectors_sql("entity_embeddings")} as e
    union all
    select question_id, entity_type, entity_id, entity_name, summary, null
    from q, entity_embeddings as e where not {is_usable_vector_sql("e.embedding")}"""

COSINE_TOP_K = f"""
    select question_id, hit_no, entity_type, entity_id, entity_name, summary, similarity
    from {_STORE_HITS}"""

HIT_PREVIEWS = f"""
    select question_id, hit_no,
        printf('%s (%s): similarity=%.3f', entity_name, entity_type, cosine) as headline,
        substring(summary, 1, 100) as preview
    from {_STORE_HITS}"""

TOP_K_BY_TYPE = f"""
    select question_id, entity_type, row_number() over (
            partition by question_id, entity_type order by similarity desc, entity_id) as hit_no,
        entity_id, similarity
    from (
        select question_id, wanted, entity_type, entity_id, max(similarity) as similarity
        from {_similarity_scores_sql()} group by all)
    qualify hit_no <= wanted"""

_MENTIONED_ENTITIES = """(
    select distinct question_id, entity_type, entity_id, true as is_named
    from questions join entity_embeddings
        on entity_name != '' and contains(lower(question), lower(entity_name)))"""

NAMED_FIRST_TOP_K = f"""
    select question_id, row_number() over (partition by question_id
            order by named desc, similarity desc, entity_type, entity_id) as hit_no,
        entity_type, entity_id, named, similarity
    from (
        select question_id, wanted, entity_type, entity_id, is_named is not null as named,
            max(similarity) as similarity
        from {_similarity_scores_sql()} left join {_MENTIONED_ENTITIES} using (question_id, entity_type, entity_id)
        group by all)
    qualify hit_no <= wanted"""

RETRIEVAL_NAME_RECALL = f"""
    with mentioned as {_MENTIONED_ENTITIES},
    found as (
        select question_id, entity_type, entity_id, min(hit_no) as hit_no
        from {_STORE_HITS} group by all)
    select question_id, count(entity_id) as named, count(hit_no) as retrieved,
        retrieved / nullif(named, 0) as recall, min(hit_no) as first_hit_no
    from questions left join mentioned using (question_id)
    left join found using (question_id, entity_type, entity_id)
    group by question_id"""

QUESTION_PROMPTS = (
    f"select question_id, hit_count, context, prompt from {STORE_PROMPTS}"
)

_EMBEDDED_QUESTIONS = f"""(select * replace (hashed as embedding)
    from {with_hashed_vector("questions", "coalesce(question, '')")})"""
_EMBEDDED_RECORDS = f"""(select *, hashed as embedding
    from {with_hashed_vector(f"({ENTITY_RECORDS})", "summary")})"""

PROMPTS_FROM_BOX_SCORES = f"""
    with asked as materialized {_EMBEDDED_QUESTIONS}, store as materialized {_EMBEDDED_RECORDS}
    select question_id, hit_count, best_type, best_id, best_similarity, prompt
    from {_prompts_sql(_hits(_similarity_scores_sql("asked", "store")))}"""
