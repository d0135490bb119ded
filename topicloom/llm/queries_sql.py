"""DuckDB SQL for the corpus queries that SQL can state. The tests compare the two."""

TOP_INNER_PRODUCTS = """
with quantised as (
    select vec_id, list_transform(embedding, lambda x: floor(256 * x::double)) as components
    from embeddings
    where vec_id is not null
      and len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored as (
    select q.vec_id as query_id, c.vec_id,
           list_inner_product(q.components, c.components)::bigint as score
    from quantised q join quantised c on q.vec_id <> c.vec_id
    where q.vec_id % 50 = 0
)
select query_id,
       (row_number() over (partition by query_id order by score desc, vec_id))::int as rank,
       vec_id, score
from scored
qualify rank <= 5
"""
