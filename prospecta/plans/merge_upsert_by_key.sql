-- Messages after the 2024-07-01 cut merged by event_id into those loaded by it.
with ev as (
    select distinct *,
           case when regexp_full_match(left(proctime, 14), '[0-9]{14}')
                then try_strptime(left(proctime, 14), '%Y%m%d%H%M%S') end as stamp
    from crm_events
),
target as (select * from ev where stamp <= timestamp '2024-07-01 00:00:00'),
delta as (select * from ev where not coalesce(stamp <= timestamp '2024-07-01 00:00:00', false))
select event_id, event_kind, proctime from delta
union all
select event_id, event_kind, proctime from target
where event_id not in (select event_id from delta)
