-- Allow-listed inbound calls with ACD attributes, origin as fallback.
with acd as (
    select cast(trim(idacd) as bigint) as id_acd, trim(upper(desacd)) as acd_code, nombre as ds_acd,
           medio as source, medio as source_esp, medio_cdm as source_cdm,
           clasificacion_submedio as source_subcategory, canal as channel,
           trim(canal_cdm) as channel_cdm, upper(tlf) as phone_number, empresa as company_name,
           cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
           fecha_inicio as dt_start, fecha_fin as dt_end
    from acd_master where regexp_full_match(trim(idacd), '[+-]?[0-9]+')
),
ori as (
    select distinct trim(upper(origen)) as ds_origin, medio as source, medio_cdm as source_cdm,
           clasificacion_submedio as source_subcategory, canal as channel,
           trim(canal_cdm) as channel_cdm, compania as company_name,
           cast(null as varchar) as ds_business_model, ds_tipologia_campana as ds_campaign_type,
           fecha_inicio as dt_start, fecha_fin as dt_end
    from origin_master where origen is not null and canal is not null
),
calls as (
    select *, case when origeninternet = '' then desorigen else origeninternet end as o_key
    from inbound_calls
    where bi_campana in (select altitude from campaign_master where marketing_flag = 1)
),
j as (
    select c.*, a.source_esp as a_source_esp, a.source as a_source, a.channel as a_channel,
           a.source_cdm as a_source_cdm, a.source_subcategory as a_source_subcategory,
           a.channel_cdm as a_channel_cdm, a.company_name as a_company_name,
           a.ds_campaign_type as a_ds_campaign_type,
           o.source as o_source, o.source_cdm as o_source_cdm,
           o.source_subcategory as o_source_subcategory, o.channel_cdm as o_channel_cdm,
           o.company_name as o_company_name, o.ds_campaign_type as o_ds_campaign_type,
           (c.idnumacd is null or c.idnumacd = 0) as missing
    from calls c
    left join acd a on a.id_acd = c.idnumacd
        and a.dt_start <= cast(c.fentradacampana as date) and cast(c.fentradacampana as date) <= a.dt_end
    left join ori o on o.ds_origin = c.o_key
        and o.dt_start <= cast(c.fentradacampana as date) and cast(c.fentradacampana as date) <= o.dt_end
)
select distinct call_id, idprospecto as id_prospect, idnumacd as id_num_acd,
       id_easycode as id_easy_code, bi_campana as campaign_name,
       fentradacampana as dh_campaign_entry, o_key as ds_origin,
       upper(case when coalesce(a_source_esp = 'SEGUN ORIGEN' or missing, false) then o_source else a_source_esp end) as source_esp,
       upper(case when coalesce(a_source = 'SEGUN ORIGEN' or missing, false) then o_source_cdm else a_source_cdm end) as source_cdm,
       upper(case when coalesce(a_source = 'SEGUN ORIGEN' or missing, false) then o_source_subcategory else a_source_subcategory end) as source_subcategory,
       upper(case when coalesce(a_channel = 'SEGUN ORIGEN' or missing, false) then o_channel_cdm else a_channel_cdm end) as channel_cdm,
       upper(case when coalesce(a_source = 'SEGUN ORIGEN' or missing, false) then o_company_name else a_company_name end) as company_name,
       upper(case when coalesce(a_source = 'SEGUN ORIGEN' or missing, false) then o_ds_campaign_type else a_ds_campaign_type end) as ds_campaign_type
from j
