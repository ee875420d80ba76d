-- Wide table: per publisher, distinct third parties using each listed feature.
WITH snap AS (SELECT page_id, page, custom_metrics FROM crawl_pages WHERE date = DATE '2024-06-01' AND client = 'desktop' AND is_root_page AND rank <= 1000000),
ok AS (SELECT page_id, page, json_extract(custom_metrics, '$."privacy-sandbox".privacySandBoxAPIUsage') AS u
       FROM snap WHERE custom_metrics IS NOT NULL AND json_valid(custom_metrics) AND json_type(custom_metrics) = 'OBJECT'),
ent AS (SELECT page_id, page, e.key AS third_party_domain, e.value AS v
        FROM ok, json_each(ok.u) e WHERE json_type(ok.u) = 'OBJECT'),
usage_rows AS (SELECT page_id, page, third_party_domain, a.value->>'$' AS api
        FROM ent, json_each(ent.v) a WHERE json_type(ent.v) = 'ARRAY' AND a.type = 'VARCHAR'),
rd_hosts AS (SELECT DISTINCT host FROM (SELECT CASE WHEN strpos(page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END AS host FROM snap) h WHERE host IS NOT NULL),
rd_rules AS (
  SELECT DISTINCT kind,
         CASE kind WHEN 1 THEN regexp_replace(lower(trim(rule)), '^\*\.', '')
                   WHEN 2 THEN regexp_replace(lower(trim(rule)), '^!', '')
                   ELSE lower(trim(rule)) END AS key
  FROM suffix_rules WHERE rule IS NOT NULL AND kind IN (0, 1, 2)),
rd_lab AS (SELECT host, string_split(lower(host), '.') AS parts, len(string_split(lower(host), '.')) AS n FROM rd_hosts),
rd_cand AS (SELECT host, n, k, array_to_string(parts[n - k + 1:n], '.') AS suf FROM rd_lab, range(1, n + 1) r(k)),
rd_match AS (
  SELECT c.host, c.k AS len, 0 AS is_exc FROM rd_cand c JOIN rd_rules r ON r.kind = 0 AND r.key = c.suf
  UNION ALL
  SELECT c.host, c.k + 1, 0 FROM rd_cand c JOIN rd_rules r ON r.kind = 1 AND r.key = c.suf WHERE c.k + 1 <= c.n
  UNION ALL
  SELECT c.host, c.k - 1, 1 FROM rd_cand c JOIN rd_rules r ON r.kind = 2 AND r.key = c.suf),
rd_len AS (
  SELECT host, CASE WHEN max(is_exc) = 1 THEN max(len) FILTER (WHERE is_exc = 1) ELSE max(len) END AS ps_len
  FROM rd_match GROUP BY host),
rd AS (
  SELECT l.host,
         CASE WHEN NOT regexp_full_match(l.host, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                   AND m.ps_len IS NOT NULL AND l.n > m.ps_len
              THEN array_to_string(string_split(l.host, '.')[l.n - m.ps_len:l.n], '.') END AS registrable_domain
  FROM rd_lab l LEFT JOIN rd_len m USING (host)),
usage AS (SELECT u.page_id, rd.registrable_domain AS publisher, u.third_party_domain, u.api
          FROM usage_rows u LEFT JOIN rd ON rd.host = CASE WHEN strpos(u.page, '//') > 0 THEN nullif(regexp_replace(regexp_replace(regexp_extract(u.page, '//([^/?#]*)', 1), '(?s)^.*@', ''), ':[0-9]*$', ''), '') END),
hint_raw AS (
  SELECT page_id, publisher, third_party_domain, api,
         regexp_replace(part, '^[\s\x0B\p{Z}\x{FEFF}]+|[\s\x0B\p{Z}\x{FEFF}]+$', '', 'g') AS hint, pos
  FROM (SELECT page_id, publisher, third_party_domain, api,
               unnest(regexp_split_to_array(substr(api, 11), '[,\n\x00]')) AS part,
               generate_subscripts(regexp_split_to_array(substr(api, 11), '[,\n\x00]'), 1) AS pos
        FROM usage WHERE starts_with(api, 'accept-ch|')) x),
hints AS (
  SELECT page_id, publisher, third_party_domain, api, hint,
         CAST(row_number() OVER (PARTITION BY page_id, third_party_domain, api, dup ORDER BY pos) AS INTEGER) AS position
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id, third_party_domain, api, pos) AS dup FROM hint_raw) y
  WHERE hint <> ''),
features AS (
  SELECT DISTINCT publisher, third_party_domain, CASE WHEN hint IN ('UA', 'Arch', 'Bitness', 'Full-Version-List', 'Mobile', 'Model', 'Platform', 'Platform-Version', 'WoW64') THEN 'Sec-CH-UA-' || hint ELSE replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(array_to_string(list_transform(string_split(hint, '-'), lambda s: upper(left(s, 1)) || lower(substr(s, 2))), '-'), 'Ch', 'CH'), 'Ua', 'UA'), 'Wow64', 'WoW64'), 'Dpr', 'DPR'), 'Rtt', 'RTT'), 'Ect', 'ECT'), 'Etc', 'ETC'), '-Architecture', '-Arch'), '-Arc', '-Arch'), '-Archh', '-Arch'), '-Factors', '-Factor'), '-ETC', '-ECT'), '-Modal', '-Model'), '-UA-UA', '-UA'), '-UAm', '-UA'), 'UAmodel', 'UA-Model'), 'UAplatform', 'UA-Platform'), 'Secch-UA', 'Sec-CH-UA'), 'CH-Width', 'CH-Viewport-Width'), '-UAodel', '-UA-Model'), '-Platformua-Platform', '-Platform'), '-Platformuser-Agent', '-Platform'), '-Version"', '-Version') END AS feature FROM hints
  UNION
  SELECT publisher, third_party_domain,
         CASE WHEN strpos(api, 'opics') > 0 AND strpos(substr(api, strpos(api, 'opics') + 5), '|') > 0 THEN split_part(api, '|', 1) || '-' || split_part(api, '|', 2)
              WHEN starts_with(api, 'attribution-reporting-register-source') THEN split_part(api, '|', 1)
              ELSE api END
  FROM usage WHERE NOT starts_with(api, 'accept-ch|')),
c AS (SELECT publisher, feature, count(DISTINCT third_party_domain) AS n FROM features GROUP BY ALL)
SELECT publisher,
       CAST(sum(CASE WHEN feature = 'runAdAuction' THEN n ELSE 0 END) AS BIGINT) AS runAdAuction,
       CAST(sum(CASE WHEN feature = 'navigator.userAgentData.getHighEntropyValues' THEN n ELSE 0 END) AS BIGINT) AS navigator_userAgentData_getHighEntropyValues,
       CAST(sum(CASE WHEN feature = 'fencedFrameJs' THEN n ELSE 0 END) AS BIGINT) AS fencedFrameJs,
       CAST(sum(CASE WHEN feature = 'attribution-reporting-eligible' THEN n ELSE 0 END) AS BIGINT) AS attribution_reporting_eligible,
       CAST(sum(CASE WHEN feature = 'attribution-reporting-register-source' THEN n ELSE 0 END) AS BIGINT) AS attribution_reporting_register_source,
       CAST(sum(CASE WHEN feature = 'navigator.credentials.get' THEN n ELSE 0 END) AS BIGINT) AS navigator_credentials_get,
       CAST(sum(CASE WHEN feature = 'IdentityProvider.getUserInfo' THEN n ELSE 0 END) AS BIGINT) AS IdentityProvider_getUserInfo,
       CAST(sum(CASE WHEN feature = 'IdentityProvider.close' THEN n ELSE 0 END) AS BIGINT) AS IdentityProvider_close,
       CAST(sum(CASE WHEN feature = 'navigator.login.setStatus' THEN n ELSE 0 END) AS BIGINT) AS navigator_login_setStatus,
       CAST(sum(CASE WHEN feature = 'FencedFrameConfig.setSharedStorageContext' THEN n ELSE 0 END) AS BIGINT) AS FencedFrameConfig_setSharedStorageContext,
       CAST(sum(CASE WHEN feature = 'window.fence.getNestedConfigs' THEN n ELSE 0 END) AS BIGINT) AS window_fence_getNestedConfigs,
       CAST(sum(CASE WHEN feature = 'window.fence.reportEvent' THEN n ELSE 0 END) AS BIGINT) AS window_fence_reportEvent,
       CAST(sum(CASE WHEN feature = 'window.fence.setReportEventDataForAutomaticBeacons' THEN n ELSE 0 END) AS BIGINT) AS window_fence_setReportEventDataForAutomaticBeacons,
       CAST(sum(CASE WHEN feature = 'fenced-frame' THEN n ELSE 0 END) AS BIGINT) AS fenced_frame,
       CAST(sum(CASE WHEN feature = 'document.interestCohort' THEN n ELSE 0 END) AS BIGINT) AS document_interestCohort,
       CAST(sum(CASE WHEN feature = 'privateAggregation.contributeToHistogram' THEN n ELSE 0 END) AS BIGINT) AS privateAggregation_contributeToHistogram,
       CAST(sum(CASE WHEN feature = 'privateAggregation.contributeToHistogramOnEvent' THEN n ELSE 0 END) AS BIGINT) AS privateAggregation_contributeToHistogramOnEvent,
       CAST(sum(CASE WHEN feature = 'privateAggregation.enableDebugMode' THEN n ELSE 0 END) AS BIGINT) AS privateAggregation_enableDebugMode,
       CAST(sum(CASE WHEN feature = 'document.hasPrivateToken' THEN n ELSE 0 END) AS BIGINT) AS document_hasPrivateToken,
       CAST(sum(CASE WHEN feature = 'document.hasRedemptionRecord' THEN n ELSE 0 END) AS BIGINT) AS document_hasRedemptionRecord,
       CAST(sum(CASE WHEN feature = 'sec-private-state-token' THEN n ELSE 0 END) AS BIGINT) AS sec_private_state_token,
       CAST(sum(CASE WHEN feature = 'sec-redemption-record' THEN n ELSE 0 END) AS BIGINT) AS sec_redemption_record,
       CAST(sum(CASE WHEN feature = 'joinAdInterestGroup' THEN n ELSE 0 END) AS BIGINT) AS joinAdInterestGroup,
       CAST(sum(CASE WHEN feature = 'leaveAdInterestGroup' THEN n ELSE 0 END) AS BIGINT) AS leaveAdInterestGroup,
       CAST(sum(CASE WHEN feature = 'updateAdInterestGroups' THEN n ELSE 0 END) AS BIGINT) AS updateAdInterestGroups,
       CAST(sum(CASE WHEN feature = 'clearOriginJoinedAdInterestGroups' THEN n ELSE 0 END) AS BIGINT) AS clearOriginJoinedAdInterestGroups,
       CAST(sum(CASE WHEN feature = 'generateBid' THEN n ELSE 0 END) AS BIGINT) AS generateBid,
       CAST(sum(CASE WHEN feature = 'scoreAd' THEN n ELSE 0 END) AS BIGINT) AS scoreAd,
       CAST(sum(CASE WHEN feature = 'reportWin' THEN n ELSE 0 END) AS BIGINT) AS reportWin,
       CAST(sum(CASE WHEN feature = 'reportResult' THEN n ELSE 0 END) AS BIGINT) AS reportResult,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.append' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_append,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.clear' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_clear,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.delete' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_delete,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.set' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_set,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.run' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_run,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.selectURL' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_selectURL,
       CAST(sum(CASE WHEN feature = 'window.sharedStorage.worklet.addModule' THEN n ELSE 0 END) AS BIGINT) AS window_sharedStorage_worklet_addModule,
       CAST(sum(CASE WHEN feature = 'document.hasStorageAccess' THEN n ELSE 0 END) AS BIGINT) AS document_hasStorageAccess,
       CAST(sum(CASE WHEN feature = 'document.hasUnpartitionedCookieAccess' THEN n ELSE 0 END) AS BIGINT) AS document_hasUnpartitionedCookieAccess,
       CAST(sum(CASE WHEN feature = 'document.requestStorageAccess' THEN n ELSE 0 END) AS BIGINT) AS document_requestStorageAccess,
       CAST(sum(CASE WHEN feature = 'document.requestStorageAccessFor' THEN n ELSE 0 END) AS BIGINT) AS document_requestStorageAccessFor,
       CAST(sum(CASE WHEN feature = 'document.browsingTopics-false' THEN n ELSE 0 END) AS BIGINT) AS document_browsingTopics_false,
       CAST(sum(CASE WHEN feature = 'document.browsingTopics-true' THEN n ELSE 0 END) AS BIGINT) AS document_browsingTopics_true,
       CAST(sum(CASE WHEN feature = 'sec-browsing-topics-false' THEN n ELSE 0 END) AS BIGINT) AS sec_browsing_topics_false,
       CAST(sum(CASE WHEN feature = 'sec-browsing-topics-true' THEN n ELSE 0 END) AS BIGINT) AS sec_browsing_topics_true,
       CAST(sum(CASE WHEN feature = 'navigator.userAgentData.getHighEntropyValues' THEN n ELSE 0 END) AS BIGINT) AS navigator_UAData_getHighEntropyValues,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Bitness' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Bitness,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Device-Memory' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Device_Memory,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Downlink' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Downlink,
       CAST(sum(CASE WHEN feature = 'Sec-CH-DPR' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_DPR,
       CAST(sum(CASE WHEN feature = 'Sec-CH-ECT' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_ECT,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Forced-Colors' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Forced_Colors,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Height' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Height,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Lang' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Lang,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Partitioned-Cookies' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Partitioned_Cookies,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Prefers-Color-Scheme' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Prefers_Color_Scheme,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Prefers-Contrast' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Prefers_Contrast,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Prefers-Reduced-Data' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Prefers_Reduced_Data,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Prefers-Reduced-Motion' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Prefers_Reduced_Motion,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Prefers-Reduced-Transparency' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Prefers_Reduced_Transparency,
       CAST(sum(CASE WHEN feature = 'Sec-CH-RTT' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_RTT,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Save-Data' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Save_Data,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-*' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_star,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Arch' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Arch,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Bitness' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Bitness,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Browser' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Browser,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Form-Factor' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Form_Factor,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Full' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Full,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Full-Version' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Full_Version,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Full-Version-List' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Full_Version_List,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Mobile' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Mobile,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Model' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Model,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Platform' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Platform,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Platform-Version' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Platform_Version,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Platform-WoW64' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Platform_WoW64,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-Reduced' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_Reduced,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-UA' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_UA,
       CAST(sum(CASE WHEN feature = 'Sec-CH-UA-WoW64' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_UA_WoW64,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Viewport-Height' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Viewport_Height,
       CAST(sum(CASE WHEN feature = 'Sec-CH-Viewport-Width' THEN n ELSE 0 END) AS BIGINT) AS Sec_CH_Viewport_Width
FROM c GROUP BY publisher
