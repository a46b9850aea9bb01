-- The five rows with the highest integer inner product for every fiftieth vector.
with whole as (
    select vec_id, [cast(floor(256 * cast(x as double)) as bigint) for x in embedding] as vector
    from embeddings
    where vec_id is not null and len(embedding) > 0
      and len([x for x in embedding if x is null or not isfinite(x)]) = 0
),
scored as (
    select q.vec_id as query_id, c.vec_id, cast(list_inner_product(q.vector::double[], c.vector::double[]) as bigint) as score
    from whole q join whole c on q.vec_id <> c.vec_id and len(q.vector) = len(c.vector)
    where q.vec_id % 50 = 0
)
select query_id, cast(row_number() over (partition by query_id order by score desc, vec_id) as integer) as rank, vec_id, score
from scored
qualify rank <= 5
