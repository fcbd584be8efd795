SELECT anchor_day FROM anchor
