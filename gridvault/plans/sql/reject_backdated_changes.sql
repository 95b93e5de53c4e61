-- needs: pp_attr pp_status sub_attr sub_status line_attr line_status occ_detail wo_detail
SELECT DISTINCT * FROM (
  SELECT * FROM pp_attr_rejects UNION ALL SELECT * FROM pp_status_rejects
  UNION ALL SELECT * FROM sub_attr_rejects UNION ALL SELECT * FROM sub_status_rejects
  UNION ALL SELECT * FROM line_attr_rejects UNION ALL SELECT * FROM line_status_rejects
  UNION ALL SELECT * FROM occ_detail_rejects UNION ALL SELECT * FROM wo_detail_rejects)
