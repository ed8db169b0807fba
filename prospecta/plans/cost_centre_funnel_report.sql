-- Prospects per resolved cost centre and funnel stage, with placeholder resolutions.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p,
           case when json_valid(ownership) then json_extract_string(ownership, '$.costCenter') end as cc,
           case when json_valid(ownership) then json_extract_string(ownership, '$.ownerUserId') end as owner
    from crm_events
),
latest as (
    select *, row_number() over (partition by event_kind, p
                                 order by event_datetime desc nulls first, event_id desc) as rn
    from ev where p is not null
),
cr as (select * from latest where event_kind = 'opportunity_created' and rn = 1),
asg as (select * from latest where event_kind = 'visit_assigned' and rn = 1),
upd as (select * from latest where event_kind = 'opportunity_updated' and rn = 1),
hist as (
    select p, last_value(case when cc not in ('89', '892') then cc end ignore nulls) over (
               partition by p order by event_datetime asc nulls last, event_id asc
               rows between unbounded preceding and 1 preceding) as prev_cc,
           row_number() over (partition by p order by event_datetime desc nulls first, event_id desc) as rn
    from (select distinct p, event_id, event_datetime, cc from ev
          where event_kind = 'opportunity_updated' and p is not null)
),
tlv as (select distinct p from ev where p is not null and event_kind in ('opportunity_created', 'offer_sent') and upper(owner) = 'TLVANU'),
dto as (
    select distinct c.p from ev c where c.event_kind = 'opportunity_created' and c.p is not null
      and c.opportunity_number in (select opportunity_number from ev where event_kind = 'opportunity_closed'
                                   and number_integration_id is not null and change_reason like '%Due to Opp%')
),
costs as (
    select cr.p, coalesce(cr.cc, asg.cc, upd.cc) as actual, h.prev_cc,
           tlv.p is not null as tl, dto.p is not null as dt
    from cr left join asg on asg.p = cr.p left join upd on upd.p = cr.p
    left join hist h on h.p = cr.p and h.rn = 1
    left join tlv on tlv.p = cr.p left join dto on dto.p = cr.p
),
resolved as (
    select p, actual,
           case when actual = '89' then coalesce(prev_cc, actual)
                when actual = '892' and (tl or dt) then coalesce(prev_cc, actual)
                else actual end as cost_center
    from costs
),
kinds as (select p, list(distinct event_kind) as k from ev where p is not null group by p),
closed_p as (select p from cr where opportunity_number in (select opportunity_number from ev where event_kind = 'opportunity_closed')),
status as (
    select kinds.p,
           case when list_contains(k, 'visit_installed') then 'INSTALLED'
                when list_contains(k, 'offer_sent') then 'OFFERSENT'
                when kinds.p in (select p from closed_p) then 'CLOSED'
                when list_contains(k, 'visit_assigned') then 'ASSIGNED'
                when list_contains(k, 'visit_booked') then 'BOOKED'
                when list_contains(k, 'opportunity_updated') then 'UPDATED'
                else 'CREATED' end as prospect_status
    from kinds where kinds.p in (select p from cr)
)
select r.cost_center, s.prospect_status, count(*) as n_prospects,
       count(*) filter (where r.cost_center is distinct from r.actual) as n_resolved
from resolved r join status s on s.p = r.p
group by all
