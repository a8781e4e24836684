CASE WHEN cleaned_veh_reg_no NOT IN ('', 'new', 'none', 'nan')
     THEN first_value($1) OVER (
         PARTITION BY cleaned_veh_reg_no ORDER BY length($1) DESC NULLS LAST, $1 DESC)
     ELSE $1
END
