-- Latest update's cost centre and the last real one strictly before it.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p,
           case when json_valid(ownership) then json_extract_string(ownership, '$.costCenter') end as cc
    from crm_events
),
upd as (
    select distinct p, event_id, event_datetime, cc from ev
    where event_kind = 'opportunity_updated' and p is not null
),
ordered as (
    select *,
           last_value(case when cc not in ('89', '892') then cc end ignore nulls) over (
               partition by p order by event_datetime asc nulls last, event_id asc
               rows between unbounded preceding and 1 preceding) as prev_cc,
           row_number() over (partition by p order by event_datetime desc nulls first, event_id desc) as rn
    from upd
)
select p as id_prospect, cc as raw_cost_center, prev_cc as prev_cost_center
from ordered where rn = 1
