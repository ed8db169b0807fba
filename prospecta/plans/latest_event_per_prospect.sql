-- Newest message per (event_kind, prospect); NULL time counts as newest.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
ranked as (
    select event_kind, p, event_id, event_datetime, opportunity_number,
           row_number() over (partition by event_kind, p
                              order by event_datetime desc nulls first, event_id desc) as rn
    from ev where p is not null
)
select event_kind, p as id_prospect, event_id, event_datetime, opportunity_number
from ranked where rn = 1
