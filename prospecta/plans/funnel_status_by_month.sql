-- Prospects per creation month and current-state funnel stage.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
latest as (
    select *, row_number() over (partition by event_kind, p
                                 order by event_datetime desc nulls first, event_id desc) as rn
    from ev where p is not null
),
cr as (select * from latest where event_kind = 'opportunity_created' and rn = 1),
kinds as (select p, list(distinct event_kind) as k from ev where p is not null group by p),
closed_opp as (select distinct opportunity_number from ev where event_kind = 'opportunity_closed'),
st as (
    select cr.p,
           case when list_contains(kinds.k, 'visit_installed') then 'INSTALLED'
                when list_contains(kinds.k, 'offer_sent') then 'OFFERSENT'
                when cr.opportunity_number in (select opportunity_number from closed_opp) then 'CLOSED'
                when list_contains(kinds.k, 'visit_assigned') then 'ASSIGNED'
                when list_contains(kinds.k, 'visit_booked') then 'BOOKED'
                when list_contains(kinds.k, 'opportunity_updated') then 'UPDATED'
                else 'CREATED' end as prospect_status,
           coalesce(timezone('Europe/Madrid', cr.lead_generation_datetime at time zone 'UTC'), cr.creation_datetime) as creation
    from cr join kinds on kinds.p = cr.p
)
select cast(date_trunc('month', creation) as date) as creation_month, prospect_status, count(distinct p) as n_prospects
from st group by all
