-- The orders of all hours in the busiest peak-hour area.
-- uses: area_members, busiest_area
SELECT * FROM area_members SEMI JOIN busiest_area USING (zrow, zcol)
