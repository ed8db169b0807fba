-- Parsed prospect ids and ISO visit creation time of every profile row.
with prof as (
    select id_easycode,
           try_cast(try_cast(trim(sidprospecto) as decimal(38,0)) as bigint) as id_prospect,
           try_cast(try_cast(trim(srelacionadaprospectid) as decimal(38,0)) as bigint) as id_prospect_related,
           case when regexp_full_match(dfechacreavisita, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)?')
                then try_cast(replace(dfechacreavisita, 'T', ' ') as timestamp) end as dh_visit_crea,
           trim(scampanacreacionprospecto) as c, trim(srscampanaoriginal) as o,
           srefercampanaorigen as refer, trim(campania) as k
    from contact_profiles
)
select id_easycode, id_prospect, id_prospect_related, dh_visit_crea from prof
