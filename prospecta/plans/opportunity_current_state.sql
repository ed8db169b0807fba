-- One current-state row per prospect from the newest message of each kind.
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
bk as (select * from latest where event_kind = 'visit_booked' and rn = 1),
asg as (select * from latest where event_kind = 'visit_assigned' and rn = 1),
upd as (select * from latest where event_kind = 'opportunity_updated' and rn = 1),
ins as (select * from latest where event_kind = 'visit_installed' and rn = 1),
ofr as (select * from latest where event_kind = 'offer_sent' and rn = 1),
cl as (
    select * from (
        select *, row_number() over (partition by opportunity_number
                                     order by event_datetime desc nulls first, event_id desc) as rn
        from ev where event_kind = 'opportunity_closed') where rn = 1
)
select cr.p as id_prospect, cr.opportunity_number,
       case when ins.p is not null then 'INSTALLED'
            when ofr.p is not null then 'OFFERSENT'
            when cl.opportunity_number is not null then 'CLOSED'
            when asg.p is not null then 'ASSIGNED'
            when bk.p is not null then 'BOOKED'
            when upd.p is not null then 'UPDATED'
            else 'CREATED' end as prospect_status,
       coalesce(timezone('Europe/Madrid', cr.lead_generation_datetime at time zone 'UTC'),
                cr.creation_datetime) as dh_prospect_creation,
       coalesce(cr.segment, bk.segment) as segment,
       coalesce(cr.zip_code, bk.zip_code, asg.zip_code, ofr.zip_code) as zip_code,
       coalesce(ins.status_name, ofr.status_name, cl.status_name, asg.status_name, bk.status_name) as status_name,
       cl.change_reason as closing_reason,
       cl.event_datetime as dh_closing
from cr
left join bk on bk.p = cr.p
left join asg on asg.p = cr.p
left join upd on upd.p = cr.p
left join ins on ins.p = cr.p
left join ofr on ofr.p = cr.p
left join cl on cl.opportunity_number = cr.opportunity_number
