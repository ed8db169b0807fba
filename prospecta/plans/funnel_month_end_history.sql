-- The funnel stage of every prospect by the messages before the end of each month.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events where event_datetime is not null
),
months as (
    select unnest(generate_series(date_trunc('month', min(event_datetime)), date_trunc('month', max(event_datetime)), interval 1 month)) as m
    from ev
),
prospect as (
    select distinct on (m, p) m, p, opportunity_number as deal from ev join months on event_datetime < m + interval 1 month
    where event_kind = 'opportunity_created' and p is not null
    order by m, p, event_datetime desc, event_id desc
),
kinds as (select p, event_kind, min(event_datetime) as t from ev where p is not null group by 1, 2),
seen as (select m, p, list(event_kind) as k from kinds join months on t < m + interval 1 month group by 1, 2),
closed as (
    select distinct m, opportunity_number as deal from ev join months on event_datetime < m + interval 1 month
    where event_kind = 'opportunity_closed'
)
select cast(prospect.m as date) as month,
       case when list_contains(k, 'visit_installed') then 'INSTALLED'
            when list_contains(k, 'offer_sent') then 'OFFERSENT'
            when closed.deal is not null then 'CLOSED'
            when list_contains(k, 'visit_assigned') then 'ASSIGNED'
            when list_contains(k, 'visit_booked') then 'BOOKED'
            when list_contains(k, 'opportunity_updated') then 'UPDATED'
            else 'CREATED' end as prospect_status,
       count(*) as n_prospects
from prospect join seen using (m, p) left join closed using (m, deal)
group by 1, 2
