-- Messages after the 2024-07-01 cut, strictly newer than the loaded set's mark.
with ev as (
    select distinct *,
           case when regexp_full_match(left(proctime, 14), '[0-9]{14}')
                then try_strptime(left(proctime, 14), '%Y%m%d%H%M%S') end as stamp
    from crm_events
),
loaded as (select * from ev where stamp <= timestamp '2024-07-01 00:00:00'),
rest as (select * from ev where not coalesce(stamp <= timestamp '2024-07-01 00:00:00', false)),
mark as (select coalesce(max(event_datetime), timestamp '1900-01-01 00:00:00') as m from loaded)
select distinct event_id, event_kind, event_datetime
from rest where event_datetime > (select m from mark)
