-- Reporting date per prospect from current state, last activity and the newest booking.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
latest as (
    select *, row_number() over (partition by event_kind, p
                                 order by event_datetime desc nulls first, event_id desc) as rn
    from ev where p is not null
),
lk as (select * from latest where rn = 1),
cr as (select * from lk where event_kind = 'opportunity_created'),
bk as (select * from lk where event_kind = 'visit_booked'),
close_opp as (
    select * from (
        select opportunity_number, event_datetime,
               row_number() over (partition by opportunity_number
                                  order by event_datetime desc nulls first, event_id desc) as rn
        from ev where event_kind = 'opportunity_closed') where rn = 1
),
bridge as (
    select distinct opportunity_number, p from ev
    where event_kind = 'opportunity_created' and p is not null
),
backfill as (
    select p, max(event_datetime) as t from (
        select c.p as p, c.event_datetime from ev c
        where c.event_kind = 'opportunity_closed' and c.p is not null
        union all
        select b.p, c.event_datetime from ev c join bridge b on b.opportunity_number = c.opportunity_number
        where c.event_kind = 'opportunity_closed' and c.p is null
    ) group by p
),
times as (
    select lk.p, lk.event_datetime as t from lk
    where lk.event_kind <> 'opportunity_closed' and lk.p in (select p from cr)
    union all
    select cr.p, co.event_datetime from cr join close_opp co on co.opportunity_number = cr.opportunity_number
    union all
    select b.p, b.t from backfill b where b.p in (select p from cr)
),
last_mod as (
    select p, timezone('Europe/Madrid', max(t) at time zone 'UTC') as dh_last_modification
    from times group by p
),
st as (
    select cr.p,
           case when exists (select 1 from lk x where x.p = cr.p and x.event_kind = 'visit_installed') then 'INSTALLED'
                when exists (select 1 from lk x where x.p = cr.p and x.event_kind = 'offer_sent') then 'OFFERSENT'
                when exists (select 1 from close_opp co where co.opportunity_number = cr.opportunity_number) then 'CLOSED'
                when exists (select 1 from lk x where x.p = cr.p and x.event_kind = 'visit_assigned') then 'ASSIGNED'
                when exists (select 1 from lk x where x.p = cr.p and x.event_kind = 'visit_booked') then 'BOOKED'
                when exists (select 1 from lk x where x.p = cr.p and x.event_kind = 'opportunity_updated') then 'UPDATED'
                else 'CREATED' end as prospect_status,
           coalesce(timezone('Europe/Madrid', cr.lead_generation_datetime at time zone 'UTC'), cr.creation_datetime) as creation,
           coalesce(cr.segment_subtype, bk.segment_subtype) as subtype,
           bk.end_construction_date as ec, timezone('Europe/Madrid', bk.visit_appointment_date at time zone 'UTC') as va
    from cr left join bk on bk.p = cr.p
)
select st.p as id_prospect,
       case when upper(trim(st.subtype)) like '%COMUNIDAD%' and st.prospect_status = 'INSTALLED'
                 and strftime(lm.dh_last_modification, '%Y/%m') > strftime(st.creation, '%Y/%m')
            then lm.dh_last_modification
            else coalesce(case when year(st.ec) > 1980 then st.ec end,
                          case when year(st.va) > 1980 then st.va end, st.creation) end as dh_foto,
       st.creation as dh_foto_online, 'S' as is_foto, 'S' as is_foto_online
from st left join last_mod lm on lm.p = st.p
