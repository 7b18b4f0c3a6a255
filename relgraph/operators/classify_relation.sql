-- Relation class 0-7 of each cleaned contact name, first matching keyword rule wins.
WITH named AS (
    SELECT userid, phones, contact_name, contact_phone, createtime, lastmodifytime,
           coalesce(regexp_replace(
               regexp_replace(contact_name, '\([^\n\r\x{85}\x{2028}\x{2029}]*?\)', '', 'g'),
               '[^a-zA-Z0-9\x{2E80}-\x{9FFF}]|[\x{2F01}\x{2F02}\x{3001}\x{3002}\x{3008}-\x{300B}\x{4E00}]', '', 'g'),
               '') AS clean_name
    FROM contact_info
)
SELECT *,
    CAST(CASE
        WHEN regexp_matches(clean_name, '宝贝|亲爱')
          OR regexp_matches(clean_name, '^老?[爸妈爹娘]')
          OR (regexp_matches(clean_name, '^(老婆|妻子|媳妇|老公|丈夫|儿子|女儿|老头子|老爷子|丈母娘|丈人|婆婆|内人|内子|太太|夫人|外子|爱人)')
              AND NOT regexp_matches(clean_name, '的')) THEN 1
        WHEN regexp_matches(clean_name, '^[大小二三四五六七八九十]?[哥兄弟姐妹伯叔姑婶舅姨]')
          OR regexp_matches(clean_name, '^[爷奶]')
          OR regexp_matches(clean_name, '^老[大二三四五六七八九十]') THEN 2
        WHEN regexp_matches(clean_name, '先生|老板|小姐|女士|总\z|经理\z') THEN 3
        WHEN regexp_matches(clean_name, '老师') THEN 4
        WHEN regexp_matches(clean_name, '同学') THEN 5
        WHEN regexp_matches(clean_name, '^老') THEN 6
        WHEN regexp_matches(clean_name, '提额|大额|高额|白户|黑户|额度|面签|信用|消费|金融|融资|款|借|POS|套现')
          OR (regexp_matches(clean_name, '贷|中介') AND NOT regexp_matches(clean_name, '房'))
          OR (regexp_matches(clean_name, '卡') AND regexp_matches(clean_name, '办|刷|养'))
          OR (regexp_matches(clean_name, '代') AND regexp_matches(clean_name, '办')) THEN 7
        ELSE 0
    END AS INTEGER) AS relation
FROM named
