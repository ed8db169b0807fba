-- Web-form leads with origin attributes; easy code = profile id / 10^13
-- rounded half up to 6 decimals, computed with exact integer arithmetic.
with ori as (
    select distinct trim(upper(origen)) as ds_origin, medio as source, medio_cdm as source_cdm,
           clasificacion_submedio as source_subcategory, canal as channel,
           trim(canal_cdm) as channel_cdm, compania as company_name,
           cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
           fecha_inicio as dt_start, fecha_fin as dt_end
    from origin_master where origen is not null and canal is not null
),
forms as (
    select *, cast(perfildirectorio as hugeint) as n from (select distinct on (form_id) * from web_forms)
),
scaled as (
    select *, n // 10000000 + case when (n % 10000000) * 2 >= 10000000 then 1 else 0 end as m from forms
)
select f.form_id, 'J' as source_table,
       cast(cast(m // 1000000 as varchar) || '.' || lpad(cast(m % 1000000 as varchar), 6, '0') as decimal(38,6)) as id_easy_code,
       f.descrct as campaign_name, f.fentradacampana as dh_campaign_entry, trim(upper(f.origeninternet)) as ds_origin,
       upper(o.source) as source_esp, upper(o.source_cdm) as source_cdm,
       upper(o.source_subcategory) as source_subcategory, upper(o.channel_cdm) as channel_cdm,
       upper(o.company_name) as company_name, upper(o.ds_campaign_type) as ds_campaign_type
from scaled f left join ori o on o.ds_origin = trim(upper(f.origeninternet))
    and o.dt_start <= cast(f.fentradacampana as date) and cast(f.fentradacampana as date) <= o.dt_end
