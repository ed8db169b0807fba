-- Resolved cost centre per prospect with a created message.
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
    select p, event_id, event_datetime, cc,
           last_value(case when cc not in ('89', '892') then cc end ignore nulls) over (
               partition by p order by event_datetime asc nulls last, event_id asc
               rows between unbounded preceding and 1 preceding) as prev_cc,
           row_number() over (partition by p order by event_datetime desc nulls first, event_id desc) as rn
    from (select distinct p, event_id, event_datetime, cc from ev
          where event_kind = 'opportunity_updated' and p is not null)
),
tlv as (
    select distinct p from ev
    where p is not null and event_kind in ('opportunity_created', 'offer_sent') and upper(owner) = 'TLVANU'
),
dto as (
    select distinct c.p from ev c
    where c.event_kind = 'opportunity_created' and c.p is not null
      and c.opportunity_number in (
          select opportunity_number from ev
          where event_kind = 'opportunity_closed' and number_integration_id is not null
            and change_reason like '%Due to Opp%')
),
base as (
    select cr.p, cr.opportunity_number,
           coalesce(cr.cc, asg.cc, upd.cc) as actual_cost_center,
           upd.cc as previous_cost_center,
           case when tlv.p is not null then 1 else 0 end as is_tlvanu_flg,
           case when dto.p is not null then 1 else 0 end as is_due_to_opp_flg,
           h.prev_cc
    from cr
    left join asg on asg.p = cr.p
    left join upd on upd.p = cr.p
    left join hist h on h.p = cr.p and h.rn = 1
    left join tlv on tlv.p = cr.p
    left join dto on dto.p = cr.p
)
select p as id_prospect, opportunity_number, actual_cost_center, previous_cost_center,
       is_tlvanu_flg, is_due_to_opp_flg,
       case when actual_cost_center = '89' then coalesce(prev_cc, actual_cost_center)
            when actual_cost_center = '892' and (is_tlvanu_flg = 1 or is_due_to_opp_flg = 1)
                then coalesce(prev_cc, actual_cost_center)
            else actual_cost_center end as cost_center
from base
