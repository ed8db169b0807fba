-- Funnel stage per prospect with a created message, by fixed precedence. A
-- close counts if it names the deal of the prospect's newest created message.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
prospect as (
    select distinct on (p) p, opportunity_number as deal from ev
    where event_kind = 'opportunity_created' and p is not null
    order by p, event_datetime desc nulls first, event_id desc
),
kinds as (select p, list(distinct event_kind) as k from ev where p is not null group by p)
select p as id_prospect,
       case when list_contains(k, 'visit_installed') then 'INSTALLED'
            when list_contains(k, 'offer_sent') then 'OFFERSENT'
            when deal in (select opportunity_number from ev where event_kind = 'opportunity_closed') then 'CLOSED'
            when list_contains(k, 'visit_assigned') then 'ASSIGNED'
            when list_contains(k, 'visit_booked') then 'BOOKED'
            when list_contains(k, 'opportunity_updated') then 'UPDATED'
            else 'CREATED' end as prospect_status
from prospect join kinds using (p)
