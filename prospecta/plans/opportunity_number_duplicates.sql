-- Opportunity numbers on more than one prospect's newest created message.
with ev as (
    select *, try_cast(try_cast(trim(number_integration_id) as decimal(38,0)) as bigint) as p
    from crm_events
),
cr as (
    select * from (
        select p, opportunity_number,
               row_number() over (partition by p order by event_datetime desc nulls first, event_id desc) as rn
        from ev where event_kind = 'opportunity_created' and p is not null) where rn = 1
)
select opportunity_number, count(*) as n_prospects from cr
where opportunity_number is not null
group by opportunity_number having count(*) > 1
