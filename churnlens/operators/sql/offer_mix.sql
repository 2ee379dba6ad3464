SELECT offer_type, dir_indir, customers, rank FROM offer_mix
