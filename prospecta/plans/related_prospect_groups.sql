-- Connected groups of prospects linked through related-prospect references.
with recursive edges as (
    select distinct a, b from (
        select try_cast(try_cast(trim(sidprospecto) as decimal(38,0)) as bigint) as a,
               try_cast(try_cast(trim(srelacionadaprospectid) as decimal(38,0)) as bigint) as b
        from contact_profiles
        union all
        select try_cast(try_cast(trim(srelacionadaprospectid) as decimal(38,0)) as bigint),
               try_cast(try_cast(trim(sidprospecto) as decimal(38,0)) as bigint)
        from contact_profiles)
    where a is not null and b is not null
),
reach(a, b) as (
    select a, b from edges
    union
    select r.a, e.b from reach r join edges e on e.a = r.b
),
grp as (select a as id_prospect, least(min(b), a) as group_id from reach group by a)
select id_prospect, group_id, count(*) over (partition by group_id) as group_size from grp
